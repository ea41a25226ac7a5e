"""Merge, backfill, replay and ingest reports against a brute-force merge
written in plain Python over the brute-force parser's posts."""

import collections
import datetime
import os
import re

import pyarrow.parquet as pq
import pytest

from rentlens.operators import merge
from rentlens.plans import ingest, pages
from rentlens.schema import PARSED_COLUMNS
from rentlens.sources.tables import read_listings
from tests.compare import _norm
from tests.brute_force_html import classify_pages, parse_posts


def _table(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, test_data_root):
    d = os.path.join(test_data_root, request.param)
    posts = classify_pages(_table(d, "result_pages"))
    accepted = [p for p in posts if p["reason"] is None]
    stored = {c: _table(d, c) for c in ("rooms", "apartments")}
    return d, accepted, stored


def _first_sightings(rows):
    best = {}
    for r in rows:
        k = (r["category"], r["post_link"])
        if k not in best or (r["scrape_date"], r["page_id"], r["pos"]) < (
            best[k]["scrape_date"], best[k]["page_id"], best[k]["pos"]
        ):
            best[k] = r
    return list(best.values())


def _expected_inserts(accepted, stored):
    links = {(c, r["post_link"]) for c, rows in stored.items() for r in rows}
    return [r for r in _first_sightings(accepted) if (r["category"], r["post_link"]) not in links]


def _rows(df, cols=PARSED_COLUMNS):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def _want(rows, cols=PARSED_COLUMNS):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in rows)


def test_backfill_equals_daily_replay_into_empty_tables(spark, case, scratch):
    d, accepted, _ = case
    want = _want(_first_sightings(accepted))
    assert _rows(ingest.backfill_listings(spark, d, f"{scratch}/backfill")) == want
    assert _rows(ingest.replay_daily_ingest(spark, d, f"{scratch}/replay", f"{scratch}/replay-work")) == want


def test_merge_stage_counts(spark, case):
    d, accepted, stored = case
    ids = {(c, r["id"]) for c, rows in stored.items() for r in rows}
    links = {(c, r["post_link"]) for c, rows in stored.items() for r in rows}
    want = {}
    for cat in sorted({r["category"] for r in accepted}):
        inc = [r for r in accepted if r["category"] == cat]
        new_id = [r for r in inc if (cat, r["id"]) not in ids]
        distinct_id = {r["id"]: r for r in new_id}
        new_link = [r for r in distinct_id.values() if (cat, r["post_link"]) not in links]
        want[cat] = (len(inc), len(new_id), len(distinct_id), len(new_link), len({r["post_link"] for r in new_link}))
    got = {
        r["category"]: (r["incoming"], r["new_id"], r["distinct_id"], r["new_link"], r["inserted"])
        for r in ingest.merge_stage_counts(spark, d).collect()
    }
    assert got == want
    inserted = collections.Counter(r["category"] for r in _expected_inserts(accepted, stored))
    assert {c: v[4] for c, v in got.items()} == {c: inserted.get(c, 0) for c in got}


def test_merge_stage_counts_of_odd_rows(spark, monkeypatch):
    posts = [
        ("rooms", "a_2021_03_04", "a"), ("rooms", "a_2021_03_04", "a"), ("rooms", "a_2021_03_05", "a"),
        ("rooms", None, "b"), ("rooms", "c_2021_03_04", "c"), ("rooms", "d_2021_03_04", "d"), (None, "e_2021_03_04", "e"),
    ]
    stored = [("rooms", "a_2021_03_04", "x"), ("rooms", "a_2021_03_04", "x"), ("rooms", None, "c"), ("rooms", "", None), (None, "e_2021_03_04", "e")]
    frame = lambda rows: spark.createDataFrame(rows, "category string, id string, post_link string")
    monkeypatch.setattr(ingest, "parse_result_pages", lambda *_: frame(posts))
    monkeypatch.setattr(ingest, "read_listings", lambda spark, d, table: frame(stored if table == "rooms" else []))
    got = {r[0]: tuple(r)[1:] for r in ingest.merge_stage_counts(spark, "").collect()}
    assert got == {"rooms": (6, 4, 3, 2, 3), None: (1, 1, 1, 1, 1)}


def test_merge_stage_counts_looks_up_only_ids_of_incoming_days(spark, sf0001):
    plan = ingest.merge_stage_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin \[_day#\d+\], \[_day#\d+\], LeftSemi", plan)
    assert "Expand" not in plan  # distinct values are counted without repeating each row


def test_new_neighborhoods(spark, case):
    d, accepted, stored = case
    # Only parsed posts of distinct pages count; accepted already holds those.
    known = {(c, r["neighborhood"]) for c, rows in stored.items() for r in rows if r["neighborhood"] is not None}
    acc = collections.defaultdict(list)
    for r in accepted:
        if (r["category"], r["neighborhood"]) not in known:
            acc[(r["category"], r["neighborhood"])].append(r["scrape_date"])
    want = sorted((c, n, len(v), _norm(min(v))) for (c, n), v in acc.items())
    got = sorted(tuple(_norm(x) for x in r) for r in ingest.new_neighborhoods(spark, d).collect())
    assert got == want


def test_repost_price_changes(spark, case):
    d, accepted, stored = case
    first_stored = {}
    for c, rows in stored.items():
        for r in rows:
            k = (c, r["post_link"])
            if k not in first_stored or (r["scrape_date"], r["id"]) < first_stored[k][0]:
                first_stored[k] = ((r["scrape_date"], r["id"]), r["post_price"])
    latest = {}
    for r in accepted:
        k = (r["category"], r["post_link"])
        o = (r["scrape_date"], r["page_id"], r["pos"])
        if k not in latest or o > latest[k][0]:
            latest[k] = (o, r["post_price"], r["scrape_date"])
    want = sorted(
        (k[0], k[1], first_stored[k][1], v[1], v[1] - first_stored[k][1], _norm(v[2]))
        for k, v in latest.items()
        if k in first_stored and v[1] != first_stored[k][1]
    )
    got = sorted(tuple(_norm(x) for x in r) for r in ingest.repost_price_changes(spark, d).collect())
    assert got == want


def test_listing_sightings_and_distinct_links(spark, case):
    d, accepted, _ = case
    groups = collections.defaultdict(list)
    for r in accepted:
        groups[(r["category"], r["post_link"])].append(r)
    want = sorted(
        (c, l, _norm(min(x["scrape_date"] for x in v)), _norm(max(x["scrape_date"] for x in v)),
         len({x["page_id"] for x in v}), len({x["post_price"] for x in v}),
         max(v, key=lambda x: (x["scrape_date"], x["page_id"], x["pos"]))["post_price"])
        for (c, l), v in groups.items()
    )
    got = sorted(tuple(_norm(x) for x in r) for r in pages.listing_sightings(spark, d).collect())
    assert got == want
    per_day = collections.defaultdict(lambda: (set(), set()))
    for r in accepted:
        per_day[(r["category"], r["scrape_date"])][0].add(r["page_id"])
        per_day[(r["category"], r["scrape_date"])][1].add(r["post_link"])
    approx = {(r["category"], r["scrape_date"]): (r["pages"], r["links"])
              for r in pages.approx_distinct_links_per_day(spark, d).collect()}
    assert set(approx) == set(per_day)
    for k, (pg, links) in per_day.items():
        assert approx[k][0] == len(pg)
        assert abs(approx[k][1] - len(links)) <= 0.05 * len(links)


def test_pages_per_search_day(spark, case):
    d = case[0]
    seen, acc = set(), collections.defaultdict(lambda: [0, 0, 0])
    for p in _table(d, "result_pages"):
        if p["page_id"] in seen:
            continue
        seen.add(p["page_id"])
        n = len(parse_posts(p["html"]))
        a = acc[(p["category"], p["region"], p["scrape_date"])]
        a[0] += 1
        a[1] += n == 0
        a[2] += n
    want = sorted((c, r, _norm(s), *v) for (c, r, s), v in acc.items())
    got = sorted(tuple(_norm(x) for x in r) for r in pages.pages_per_search_day(spark, d).collect())
    assert got == want


def test_validate_result_pages(spark, case, scratch):
    from tests.brute_force_html import TreeBuilder

    d = case[0]
    searches = {(s["category"], s["region"]) for s in _table(d, "search_sets")}
    rows = _table(d, "result_pages")
    want = set()
    versions = collections.defaultdict(set)
    for p in rows:
        versions[p["page_id"]].add((p["category"], p["region"], p["scrape_date"], p["html"]))
        if (p["category"], p["region"]) not in searches:
            want.add((p["page_id"], "unknown_search"))
        if any(p[c] is None for c in ("category", "region", "scrape_date", "html")):
            want.add((p["page_id"], "missing_value"))
        if p["html"] is not None and not parse_posts(p["html"]):
            b = TreeBuilder()
            b.feed(p["html"])
            if not any("ban" in n.classes() for n in b.root.descendants()):
                want.add((p["page_id"], "no_result_list"))
    want |= {(pid, "conflicting_copies") for pid, v in versions.items() if len(v) > 1}
    got = {tuple(r) for r in pages.validate_result_pages(spark, d, f"{scratch}/findings").collect()}
    assert got == want


def test_versioned_table_reuses_a_complete_label(spark, scratch):
    from rentlens.sources.versions import VersionedTable

    table = VersionedTable(spark, f"{scratch}/versions")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    p1 = table.write(a, "000001")
    # A replayed label keeps its first complete version.
    assert table.write(b, "000001").rsplit("/", 1)[-1] == p1.rsplit("/", 1)[-1]
    table.write(b, "000002")
    assert [r.x for r in table.read_latest().collect()] == [2]
    assert sorted(r.x for r in table.read_all().collect()) == [1, 2]
