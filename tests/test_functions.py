"""Hand-written cases for sizes, prices, names, dates, statistics and ranks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentlens.functions import (
    SIZE_RULES,
    classify_size,
    fold_name,
    parse_post_datetime,
    parse_price,
    strip_parentheses,
    trim_leading_space,
)
from rentlens.operators.rank import global_rank
from rentlens.operators.stats import common_price_stat, exact_median, whole_dollars

SIZE_CASES = [
    ("Sunny STUDIO", "studio"),
    ("2br with art studio", "studio"),
    ("Quiet 1BR", "one bedroom"),
    ("11br mansion", "one bedroom"),
    ("2 bd & roof deck", "two bedroom"),
    ("One bedroom in a 3br", "three bedroom"),
    ("4bdr loft", "four bedroom"),
    ("Five bedroom house", "five bedroom"),
    ("$1195 Brooklyn room", "five bedroom"),
    ("1.5 bedroom", "five bedroom"),
    ("2bed flat", "other"),
    ("2-bedroom walk-up", "other"),
    ("6br co-living", "other"),
    ("", "other"),
    (None, "other"),
]


def _one(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_size_labels(spark):
    titles = [t for t, _ in SIZE_CASES]
    got = _one(spark, titles, lambda c: classify_size(F.lower(c)))
    assert got == [label for _, label in SIZE_CASES]


def test_every_size_substring(spark):
    cases = [(f"x {s} y", label) for label, subs in SIZE_RULES for s in subs]
    got = _one(spark, [t for t, _ in cases], lambda c: classify_size(F.lower(c)))
    assert got == [label for _, label in cases]


def test_prices(spark):
    texts = ["$950", " $950 ", "$1,200", "$950.50", "", None, "$-50", "+$900", "$ 950", "１２３", "99999999999999999999"]
    assert _one(spark, texts, parse_price) == [950, 950, None, None, None, None, -50, 900, None, None, None]


def test_prices_with_thousands_separators(spark):
    texts = ["$1,150", "$12,500", "$1,15", "$1150", "$1,150.00"]
    got = _one(spark, texts, lambda c: parse_price(c, allow_thousands=True))
    assert got == [1150, 12500, None, 1150, None]


def test_neighborhood_cleaning(spark):
    got = _one(spark, [" (Harlem (West) )", " \t(Bay) ", "()", None], lambda c: trim_leading_space(strip_parentheses(c)))
    assert got == ["Harlem West ", "Bay ", "", None]


def test_fold_name(spark):
    got = _one(spark, ["  Upper East   Side ", "upper east side"], fold_name)
    assert got == ["upper east side", "upper east side"]


def test_post_datetime_is_strict_and_zone_free(spark):
    texts = ["2020-04-08 13:05", "2021-03-14 02:30", "2021-02-30 10:00", "posted recently", "2020-4-8 13:05", None]
    got = _one(spark, texts, parse_post_datetime)
    assert got == [dt.datetime(2020, 4, 8, 13, 5), dt.datetime(2021, 3, 14, 2, 30), None, None, None, None]


def test_median_and_rounding(spark):
    df = spark.createDataFrame([(1, 1000), (1, 1001), (2, 1001), (2, 1002), (3, 7)], "g int, p long")
    got = {
        r["g"]: (r["m"], r["rm"], r["ra"])
        for r in df.groupBy("g")
        .agg(
            exact_median(F.col("p")).alias("m"),
            whole_dollars(exact_median(F.col("p"))).alias("rm"),
            whole_dollars(F.avg("p")).alias("ra"),
        )
        .collect()
    }
    assert got == {1: (1000.5, 1000.0, 1000.0), 2: (1001.5, 1002.0, 1002.0), 3: (7.0, 7.0, 7.0)}


def test_common_threshold_counts_before_size_filter(spark):
    # Made-up rows: "A" has 29 posts, "B" 30 with one studio.
    rows = [("A", 1000 + i, "other") for i in range(29)] + [("B", 1000 + i, "other") for i in range(29)]
    rows += [("B", 1500, "studio")]
    df = spark.createDataFrame(rows, "neighborhood string, post_price long, size string")
    got = {
        r["neighborhood"]: r["post_price"]
        for r in common_price_stat(df, F.col("size").isin("studio"), "median").collect()
    }
    assert got == {"B": 1500.0}


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_global_rank_matches_sorted_order(spark, partitions):
    data = [(i % 17, f"n{i:03d}") for i in range(200)]
    df = spark.createDataFrame(data, "v int, name string").repartition(partitions)
    got = sorted((r["rank"], r["v"], r["name"]) for r in global_rank(df, [F.col("v").desc(), F.col("name")]).collect())
    want = [(i + 1, v, n) for i, (v, n) in enumerate(sorted(data, key=lambda x: (-x[0], x[1])))]
    assert got == want


def test_join_key_stats_splits_hot_keys_and_keeps_every_row(spark):
    from rentlens.operators.skew import join_key_stats

    # Made-up rows: key "hot" holds a third of them.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 50}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, key string")
    stats = df.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top"))
    joined = join_key_stats(df, stats, "key", "n", ["id"], hot_fraction=0.05, buckets=8)
    got = sorted((r["id"], r["key"], r["top"]) for r in joined.collect())
    tops = {r["key"]: r["top"] for r in stats.collect()}
    assert got == sorted((i, k, tops[k]) for i, k in rows)
    left = join_key_stats(df, stats.where(F.col("key") != "k1"), "key", "n", ["id"], how="left", hot_fraction=0.05)
    assert left.count() == 3000
