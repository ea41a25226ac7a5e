"""Price versions, reposted ads and collection gaps, against plain versions and made-up rows."""

import datetime as dt
from collections import Counter
from itertools import groupby

import pytest

from rentlens.plans import history, pages
from rentlens.plans.sql import reference_sql
from rentlens.sources.tables import read_listings, read_search_sets
from tests.compare import assert_same_rows, duck, rows_of_spark

DAY = dt.date(2021, 3, 1)


def _versions(sightings):
    """The same history from sorted lists: (category, link) -> rows."""
    found = []
    for key, own in groupby(sorted(sightings, key=lambda r: (r[0], r[1], r[2])), key=lambda r: r[:2]):
        runs = [(price, next(same)[2][0]) for price, same in groupby(own, key=lambda r: r[3])]
        for i, (price, since) in enumerate(runs):
            until = runs[i + 1][1] if i + 1 < len(runs) else None
            found.append((*key, i + 1, price, since, until, price - runs[i - 1][0] if i else None))
    return sorted(found)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_price_history_matches_plain_version(spark, test_data_root, scratch, which):
    d = f"{test_data_root}/{which}"
    low = lambda x: -1 if x is None else x
    sightings = []
    for table, from_page in (("rooms", 0), ("apartments", 0), (None, 1)):
        df = read_listings(spark, d, table) if table else pages.parse_result_pages(spark, d)
        for r in df.collect():
            order = (r.scrape_date, low(r.page_id), low(r.pos), from_page, r.id.encode())
            sightings.append((table or r.category, r.post_link, order, r.post_price))
    got = history.listing_price_history(spark, d, f"{scratch}/history")
    assert sorted(tuple(r) for r in got.collect()) == _versions(sightings)
    assert got.where("valid_to is null").count() == got.select("category", "post_link").distinct().count()


def test_price_that_returns_is_a_new_version(spark):
    seen = [(1, 900), (2, 900), (3, 950), (3, 950), (5, 900)]
    rows = [("rooms", "l", price, DAY + dt.timedelta(day), i) for i, (day, price) in enumerate(seen)]
    df = spark.createDataFrame(rows, "category string, post_link string, post_price long, scrape_date date, n int")
    found = history.price_versions(df, "n")
    day = lambda n: DAY + dt.timedelta(n)
    assert [tuple(r)[2:] for r in found.orderBy("version").collect()] == [
        (1, 900, day(1), day(3), None), (2, 950, day(3), day(5), 50), (3, 900, day(5), None, -50)
    ]
    prices = [[r.post_price for r in history.prices_on(found, day(n)).collect()] for n in (0, 2, 3, 4, 9)]
    assert prices == [[], [900], [950], [950], [900]]


def test_second_run_replaces_the_history(spark, sf0001, scratch):
    first = rows_of_spark(history.listing_price_history(spark, sf0001, f"{scratch}/history"))
    assert rows_of_spark(history.listing_price_history(spark, sf0001, f"{scratch}/history")) == first


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_reposted_ads_match_reference(spark, test_data_root, which):
    d = f"{test_data_root}/{which}"
    assert assert_same_rows(history.reposted_ads(spark, d), duck(d), reference_sql("reposted_ads")) > 0


def _gaps(posts):
    """The same rows from dictionaries of pages."""
    found, searches = [], {}
    for r in posts:
        searches.setdefault((r.category, r.region), {}).setdefault((r.scrape_date, r.page_id), []).append(r)

    def times(rows):
        texts = [r.datetime_text for r in rows if r.datetime_text]
        valid = []
        for text in texts:
            try:
                valid.append(dt.datetime.strptime(text, "%Y-%m-%d %H:%M"))
            except ValueError:
                pass
        return valid

    for search, by_page in searches.items():
        before = None
        for key in sorted(by_page):
            links = {r.post_link for r in by_page[key]} - {None, ""}
            if not links:
                continue
            if before:
                shared = len(links & before[1])
                gap = shared == 0
                old, new = times(before[2]), times(by_page[key])
                found.append((*search, *key, before[0], len(links), shared, gap, max(old) if gap and old else None, min(new) if gap and new else None))
            before = key[1], links, by_page[key]
    return sorted(found, key=lambda r: r[3])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_collection_gaps_match_plain_version(spark, test_data_root, which):
    d = f"{test_data_root}/{which}"
    want = _gaps(pages.extract_raw_posts(spark, d).collect())
    assert [tuple(r) for r in history.collection_gaps(spark, d).orderBy("page_id").collect()] == want and want


def test_gap_between_pages(spark):
    # Made-up posts: page 2 shares one link with page 1, page 4 none with page 2, page 3 has no links at all.
    posts = [(1, "a", "2021-03-01 10:00", 0), (1, "b", "2021-03-01 11:00", 0), (2, "b", "2021-03-01 11:00", 0), (2, "c", "soon", 0), (2, "c", "soon", 0)]
    posts += [(3, None, "2021-03-03 10:00", 1), (3, "", None, 1), (4, "d", "2021-03-04 08:00", 2), (4, "e", "2021-02-30 08:00", 2)]
    rows = [("rooms", "r", DAY + dt.timedelta(day), page, link, time) for page, link, time, day in posts]
    df = spark.createDataFrame(rows, "category string, region string, scrape_date date, page_id long, post_link string, datetime_text string")
    found = [tuple(r)[3:] for r in history.page_overlaps(df).orderBy("page_id").collect()]
    assert found == [(2, 1, 2, 1, False, None, None), (4, 2, 2, 0, True, dt.datetime(2021, 3, 1, 11), dt.datetime(2021, 3, 4, 8))]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_fetch_intervals_match_plain_version(spark, test_data_root, which):
    d = f"{test_data_root}/{which}"
    per_page = Counter((r.category, r.region, r.page_id) for r in pages.parse_result_pages(spark, d).collect())
    times = {}
    for table in ("rooms", "apartments"):
        for r in read_listings(spark, d, table).collect():
            own = times.setdefault((table, r.region), {})
            own[r.post_link] = min(own.get(r.post_link, r.post_datetime), r.post_datetime)
    want = []
    for s in read_search_sets(spark, d).collect():
        most = max((n for (c, r, _), n in per_page.items() if (c, r) == (s.category, s.region)), default=None)
        own = sorted(times.get((s.category, s.region), {}).values())
        spans = [(b - a, a) for a, b in zip(own, own[most:])] if most else []
        shortest = min(spans, default=None)
        want.append((s.search_id, s.category, s.region, most, shortest and shortest[0] // dt.timedelta(minutes=1), shortest and shortest[1]))
    assert sorted(map(tuple, history.longest_fetch_interval(spark, d).collect())) == sorted(want)


def test_busiest_span_of_few_listings(spark):
    # Made-up listings: three within an hour, two of them at once; one is stored again later.
    posts = [("a", 0), ("b", 300), ("c", 300), ("d", 340), ("d", 900), ("e", 1500)]
    start = dt.datetime(2021, 3, 27, 22)
    rows = spark.createDataFrame([("rooms", "r", link, start + dt.timedelta(minutes=m)) for link, m in posts], "category string, region string, post_link string, post_datetime timestamp_ntz")
    for size, minutes, since in ((1, 0, 300), (2, 40, 300), (4, 1500, 0), (5, None, None)):
        found = history.busiest_spans(rows, spark.createDataFrame([("rooms", "r", size)], "category string, region string, page_listings long")).collect()
        assert [tuple(r)[2:] for r in found] == ([] if minutes is None else [(minutes, start + dt.timedelta(minutes=since))])
