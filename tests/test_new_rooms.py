"""Pages read from files, posts recovered from the quarantine, and the digest of new rooms."""

import datetime as dt
from pathlib import Path

from rentlens.functions import parse_written_price
from rentlens.operators.enrich import enrich_listings
from rentlens.plans import digest, pages
from rentlens.schema import LISTING_SCHEMA, RESULT_PAGE_SCHEMA, VIEW_REQUEST_SCHEMA
from rentlens.sources.page_files import page_file_name, read_page_files
from rentlens.sources.tables import read_listings, read_view_requests
from tests.compare import rows_of_spark

DAY = dt.date(2021, 3, 4)


def _save(pages_df, root):
    for row in pages_df.select(page_file_name().alias("name"), "html").collect():
        path = Path(root, row.name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row.html.encode())


def test_page_files_give_back_any_name_and_text(spark, scratch):
    # Made-up names of searches.
    names = ["rooms", "a/b", "50%", "x=y", "two words", "Bellmère", "007", "", "..", "_x", "a+b", "*?", "%2F", "{a,b}", "#1:2"]
    rows = [(i, name, names[-i], DAY, f"\ufeff<p>é {i}</p>\r\n" * (i % 3)) for i, name in enumerate(names)]
    _save(spark.createDataFrame(rows, RESULT_PAGE_SCHEMA), scratch)
    Path(scratch, "index.html").write_text("not a page")
    Path(scratch, "category=rooms/notes.txt").write_text("not a page")
    assert sorted(tuple(r) for r in read_page_files(spark, scratch).collect()) == [r for r in rows if r[4]]


def test_listings_from_page_files(spark, sf0001, scratch):
    table = spark.read.schema(RESULT_PAGE_SCHEMA).parquet(f"{sf0001}/result_pages.parquet")
    _save(table, scratch)
    folder = Path(scratch, "category=rooms", "region=eastport", f"scrape_date={DAY}")
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "999999.html").write_bytes(b"")
    (folder / "999998.html").write_bytes(b"<li class=result-row>\xff\xfe</li>")
    got = rows_of_spark(pages.parse_page_files(spark, scratch))
    assert got == rows_of_spark(pages.parse_result_pages(spark, sf0001)) and got


def test_prices_as_people_write_them(spark):
    read = {"$1,150": 1150, "$1150.00": 1150, " $ 1,234,567.89 ": 1234567, "1150$": 1150, " $900 ": 900, "0,900": 900}
    refused = ["1,15", "11,50", "1150.0", "1150.000", "1.150", "1150 / month", "", "$", "-1150", "1,1500", ",150", "9" * 30, "١١٥٠", None]
    rows = spark.createDataFrame([(t,) for t in [*read, *refused]], "t string")
    assert [r[0] for r in rows.select(parse_written_price(rows.t)).collect()] == [*read.values(), *[None] * len(refused)]


def test_quarantine_keeps_a_post_once(spark, sf0001, scratch):
    first = rows_of_spark(pages.quarantine_rejected_posts(spark, sf0001, f"{scratch}/quarantine"))
    assert rows_of_spark(pages.quarantine_rejected_posts(spark, sf0001, f"{scratch}/quarantine")) == first and first


def _digest(requests, rooms, most):
    found = set()
    for r in {r.request_id: r for r in requests}.values():
        own = [x for x in rooms if x.neighborhood in (r.neighborhoods or []) and r.price_low is not None and r.price_low <= x.post_price <= r.price_high and x["size"] in r.sizes]
        own.sort(key=lambda x: x.id.encode())
        own.sort(key=lambda x: x.post_datetime, reverse=True)
        for rank, x in enumerate(own[:most], 1):
            found.add((r.request_id, rank, len(own), x.id, x.neighborhood, x["size"], x.post_price, x.post_datetime, x.post_link))
    return found


def test_digest_matches_plain_version(spark, test_data_root):
    for which in ("sf0.001", "odd"):
        requests, rooms = read_view_requests(spark, f"{test_data_root}/{which}"), read_listings(spark, f"{test_data_root}/{which}", "rooms").dropDuplicates(["id"])
        for most in (1, 10):
            got = [tuple(r) for r in digest.new_rooms_digest(requests, rooms, most).collect()]
            want = _digest(requests.collect(), enrich_listings(rooms).collect(), most)
            assert len(got) == len(want) and set(got) == want and want
    assert digest.new_rooms_digest(requests, rooms.limit(0)).count() == 0


def test_digest_of_any_price_range(spark):
    # Made-up rooms, one at an absurd price, and made-up selections.
    day = dt.datetime(2021, 3, 4)
    prices = [900, 10**13, *[1000 + i for i in range(1500)]]
    rooms = [(f"id{i:04d}", "rooms", "eastport", day - dt.timedelta(i), "Bay", "studio", p, f"l{i}", DAY, 1, i) for i, p in enumerate(prices)]
    asked = [(1, day, ["Bay", "Cove"], 0, 10**14, ["studio"]), (2, day, ["Bay"], 2400, 10**12, ["studio"]), (3, day, ["Cove"], 0, 10**14, ["studio"])]
    got = digest.new_rooms_digest(spark.createDataFrame(asked, VIEW_REQUEST_SCHEMA), spark.createDataFrame(rooms, LISTING_SCHEMA), 2)
    assert sorted((r.request_id, r.rank, r.matches, r.id) for r in got.collect()) == [(1, 1, 1502, "id0000"), (1, 2, 1502, "id0001"), (2, 1, 100, "id1402"), (2, 2, 100, "id1403")]
