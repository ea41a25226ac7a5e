"""Region, weekly and outlier summaries against their reference SQL."""

import datetime

import pytest
from pyspark.sql import functions as F

from rentlens.plans import trends
from rentlens.plans.pages import lifetimes
from rentlens.plans.sql import reference_sql
from rentlens.schema import LISTING_SCHEMA
from tests.compare import assert_same_rows, duck

QUERIES = [
    "region_rent_summary",
    "weekly_median_trend",
    "price_outlier_report",
    "rent_without_outliers",
    "neighborhood_canonical_names",
    "canonical_neighborhood_prices",
    "canonical_daily_median_series",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference(spark, test_data_root, which, name):
    d = f"{test_data_root}/{which}"
    n = assert_same_rows(getattr(trends, name)(spark, d), duck(d), reference_sql(name))
    assert n > 0


def test_week_start_is_monday_in_any_session_zone(spark, sf001):
    from tests.compare import rows_of_spark

    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("Pacific/Kiritimati", "America/Santiago", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = trends.weekly_median_trend(spark, sf001)
            assert all(r["week_start"].weekday() == 0 for r in df.select("week_start").distinct().collect())
            results.append(rows_of_spark(df))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


def test_a_selected_place_covers_all_its_spellings(spark, scratch):
    # Made-up rows: two spellings of one place, and another place.
    day = datetime.datetime(2020, 4, 10, 9)
    rows = [("Elm Row", 1000), ("Elm Row", 1200), ("ELM  row", 1600), ("ELM  row", 5000), ("Oak End", 1100)]
    listed = [(str(i), "rooms", "r", day, name, "room", price, f"l{i}", day.date(), i, 0) for i, (name, price) in enumerate(rows)]
    spark.createDataFrame(listed[::-1], LISTING_SCHEMA).write.parquet(f"{scratch}/places/rooms.parquet")
    got = trends.canonical_daily_median_series(spark, f"{scratch}/places", ["elm row", "Elm Row"]).collect()
    # Two rows each: the tie goes to the spelling that is first in binary order.
    assert [tuple(r) for r in got] == [("ELM  row", day.date(), 1200.0, 2, "2020-04-10")]


def test_lifetimes_by_hand(spark):
    # Made-up sightings: l1 moves to another neighborhood, l2 is seen once, l3 and l4 are apartments.
    seen = [
        ("rooms", "l1", "A", "2020-05-01", 1, 0), ("rooms", "l1", "B", "2020-05-08", 3, 0),
        ("rooms", "l2", "A", "2020-05-02", 2, 1), ("apartments", "l3", "A", "2020-05-02", 4, 0),
        ("apartments", "l4", "A", "2020-05-01", 5, 0), ("apartments", "l4", "A", "2020-05-01", 6, 0),
    ]
    df = spark.createDataFrame(seen, "category string, post_link string, neighborhood string, day string, page_id long, pos long")
    got = lifetimes(df.withColumn("scrape_date", F.to_date("day"))).collect()
    assert sorted(tuple(r) for r in got) == [("apartments", "A", 2, 1, 0.0, 0.0, 0), ("rooms", "A", 2, 1, 3.5, 3.5, 7)]
