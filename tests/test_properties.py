"""Laws the results obey, and generated inputs checked against plain Python."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentlens.functions import SIZE_RULES, classify_size, parse_price
from rentlens.plans import dashboard
from rentlens.sources.tables import read_listings
from tests.compare import rows_of_spark


def test_histogram_and_size_laws(spark, odd_dir):
    enriched = dashboard.enriched(spark, odd_dir)
    kept = enriched.where(
        F.col("neighborhood").isin("Kestrel Heights", "Alder Park", "Alder Flats")
        & F.col("post_price").between(1000, 2000)
    )
    per_hood = {r["neighborhood"]: r["count"] for r in kept.groupBy("neighborhood").count().collect()}
    hist = dashboard.rent_distribution(spark, odd_dir).groupBy("neighborhood").agg(F.sum("posts").alias("n"))
    assert {r["neighborhood"]: r["n"] for r in hist.collect()} == per_hood
    total = read_listings(spark, odd_dir, "rooms").count()
    assert dashboard.distinct_sizes(spark, odd_dir).agg(F.sum("posts")).first()[0] == total
    both = read_listings(spark, odd_dir, "rooms").where(
        F.col("neighborhood").isNotNull() & F.col("post_datetime").isNotNull()
    ).count()
    assert dashboard.posts_per_date(spark, odd_dir).agg(F.sum("posts")).first()[0] == both


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(
                [
                    rows_of_spark(dashboard.daily_median_series(spark, sf001)),
                    rows_of_spark(dashboard.neighborhood_counts(spark, sf001)),
                    rows_of_spark(dashboard.recent_posts(spark, sf001)),
                ]
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def python_size(title):
    if title is None:
        return "other"
    t = title.lower()
    for label, parts in SIZE_RULES:
        if any(p in t for p in parts):
            return label
    return "other"


FRAGMENTS = ["studio", "Studio", "1", "2", "3", "4", "5", " ", "br", "BR", "bd", "bed", "bedroom", "one", "two",
             "three", "four", "five", "$", "-", ".", "x", "room", "\t", "é"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join), min_size=1, max_size=60))
def test_size_rules_match_plain_python(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(classify_size(F.lower("t"))).collect()]
    assert got == [python_size(t) for t in titles]


def python_price(text):
    if text is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", text).replace("$", "")
    if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


PRICE_PARTS = ["$", "1", "0", "9", ",", ".", " ", "-", "+", " ", "a"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PRICE_PARTS), max_size=7).map("".join), min_size=1, max_size=60))
def test_price_rule_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_price(F.col("t"))).collect()]
    assert got == [python_price(t) for t in texts]
