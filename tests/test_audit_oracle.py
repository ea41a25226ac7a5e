"""Stored-table audits, page delivery checks and bulk request answers
against their reference SQL."""

import pytest

from rentlens.plans import audit, pages, requests
from rentlens.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck

QUERIES = {
    "links_in_both_categories": audit.links_in_both_categories,
    "daily_new_listings": audit.daily_new_listings,
    "scrape_lag_distribution": audit.scrape_lag_distribution,
    "neighborhood_name_variants": audit.neighborhood_name_variants,
    "duplicate_page_deliveries": pages.duplicate_page_deliveries,
    "answer_view_requests": requests.answer_view_requests,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference(spark, test_data_root, which, name):
    d = f"{test_data_root}/{which}"
    assert_same_rows(QUERIES[name](spark, d), duck(d), reference_sql(name))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_validate_stored_listings(spark, test_data_root, scratch, which):
    d = f"{test_data_root}/{which}"
    df = audit.validate_stored_listings(spark, d, f"{scratch}/report")
    n = assert_same_rows(df, duck(d), reference_sql("validate_stored_listings"))
    assert n > 0


def test_daily_new_listings_law(spark, sf001):
    from pyspark.sql import functions as F

    from rentlens.sources.tables import read_listings

    got = {
        r["category"]: r["n"]
        for r in audit.daily_new_listings(spark, sf001).groupBy("category").agg(F.sum("first_links").alias("n")).collect()
    }
    for table in ("rooms", "apartments"):
        assert got[table] == read_listings(spark, sf001, table).select("post_link").distinct().count()


def test_answer_view_requests_edge_cases(spark):
    import datetime as dt

    from rentlens.operators.enrich import enrich_listings
    from rentlens.schema import LISTING_SCHEMA, VIEW_REQUEST_SCHEMA

    t = dt.datetime(2020, 4, 8, 10, 0)
    # Listings and requests below are made up for the test.
    rows = [
        ("a1", "rooms", "x", t, "Bay", "sunny studio", 1000, "l1", dt.date(2020, 4, 8), 1, 0),
        ("a2", "rooms", "x", t, "Bay", "studio", 1001, "l2", dt.date(2020, 4, 8), 1, 1),
        ("a3", "rooms", "x", t, "Bay", "2br", 1500, "l3", dt.date(2020, 4, 8), 1, 2),
        ("a4", "rooms", "x", t, "bay", "studio", 1200, "l4", dt.date(2020, 4, 8), 1, 3),
    ]
    listings = enrich_listings(spark.createDataFrame(rows, LISTING_SCHEMA))
    reqs = spark.createDataFrame(
        [
            (1, t, ["Bay", "Bay"], 1000, 1001, ["studio"]),
            (1, t, ["Bay", "Bay"], 1000, 1001, ["studio"]),
            (2, t, ["Bay"], 2000, 1000, ["studio"]),
            (3, t, ["Bay"], None, 2000, ["studio"]),
            (4, t, None, 1000, 2000, ["studio"]),
            (5, t, [], 1000, 2000, ["studio"]),
            (6, t, ["Bay", " Bay"], 1000, 2000, ["loft"]),
            (7, t, ["Bay"], 1000, 2000, []),
            (8, t, ["Bay"], 1000, 2000, ["studio", "two bedroom"]),
        ],
        VIEW_REQUEST_SCHEMA,
    )
    got = sorted(tuple(r) for r in requests.answer_requests(reqs, listings).collect())
    assert got == [
        (1, "Bay", 2, 1000.5),
        (2, "Bay", 0, None),
        (3, "Bay", 0, None),
        (6, " Bay", 0, None),
        (6, "Bay", 0, None),
        (7, "Bay", 0, None),
        (8, "Bay", 3, 1001.0),
    ]


def test_a_selection_may_cover_any_price_range(spark):
    import datetime as dt

    from rentlens.schema import VIEW_REQUEST_SCHEMA

    # Listings and requests below are made up for the test.
    prices = [900, 10**13, 1000, 1100, 900]
    listings = spark.createDataFrame([("Bay", "studio", p) for p in prices], "neighborhood string, size string, post_price long")
    asked = [(i, dt.datetime(2020, 4, 8), ["Bay"], low, high, ["studio"]) for i, (low, high) in enumerate([(0, 10**14), (1000, 10**13), (901, 999)])]
    got = requests.answer_requests(spark.createDataFrame(asked, VIEW_REQUEST_SCHEMA), listings).collect()
    assert sorted(map(tuple, got)) == [(0, "Bay", 5, 1000.0), (1, "Bay", 3, 1100.0), (2, "Bay", 0, None)]
