"""Approximate summaries stay within their stated bounds."""

import collections
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentlens.plans import approx, dashboard


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def rooms(request, test_data_root):
    d = os.path.join(test_data_root, request.param)
    return d, pq.read_table(os.path.join(d, "rooms.parquet")).to_pylist()


def test_common_neighborhood_bounds(spark, rooms):
    d, rows = rooms
    counts = collections.Counter(r["neighborhood"] for r in rows if r["neighborhood"] is not None)
    n = sum(counts.values())
    got = {r["neighborhood"]: r["posts"] for r in approx.approx_common_neighborhoods(spark, d).collect()}
    for name, c in counts.items():
        if c >= 30 + 0.001 * n:
            assert name in got
        if c < 30 - 0.001 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * n


def test_estimates_stay_close_with_more_names_than_the_summary_tracks(spark):
    # Made-up names: one holds a third of the rows, the others are ten times as many as are tracked.
    n, tracked = 300_000, 1000
    name = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("v"), F.col("id") % 10_000))
    rows = spark.range(0, n, 1, 4).select(name.alias("v"))
    truth = {r["v"]: r["count"] for r in rows.groupBy("v").count().collect()}
    got = {r["name"]: r["posts"] for r in approx.frequent_names(rows, "v", tracked).collect()}
    assert len(truth) > tracked and "hot" in got
    assert all(abs(posts - truth[v]) <= 10 / tracked * n for v, posts in got.items())


def _rank_ok(sorted_prices, value, target, tol):
    # Some occurrence of ``value`` has a 1-based rank within ``tol`` of ``target``.
    ranks = [i + 1 for i, p in enumerate(sorted_prices) if p == value]
    return any(abs(r - target) <= tol for r in ranks)


def test_daily_median_rank_bound(spark, rooms):
    d, rows = rooms
    groups = collections.defaultdict(list)
    for r in rows:
        if r["neighborhood"] is not None and r["post_datetime"] is not None:
            groups[(r["post_datetime"].date(), r["neighborhood"])].append(r["post_price"])
    got = approx.approx_daily_median_series(spark, d).collect()
    assert len(got) == len(groups)
    for r in got:
        prices = sorted(groups[(r["post_date"], r["neighborhood"])])
        assert r["posts"] == len(prices)
        n = len(prices)
        middle = [prices[(n - 1) // 2], prices[n // 2]]
        if n <= 100:
            assert r["median_price"] in middle
        else:
            assert _rank_ok(prices, r["median_price"], (n + 1) / 2, 0.01 * n)


def test_quartiles_rank_bound(spark, rooms):
    d, rows = rooms
    groups = collections.defaultdict(list)
    for r in rows:
        if r["neighborhood"] is not None:
            groups[r["neighborhood"]].append(r["post_price"])
    for r in approx.approx_neighborhood_quartiles(spark, d).collect():
        prices = sorted(groups[r["neighborhood"]])
        n = len(prices)
        assert r["posts"] == n
        assert prices[0] <= r["p25"] <= r["p50"] <= r["p75"] <= prices[-1]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert _rank_ok(prices, v, q * n, max(0.01 * n, 1))


def test_exact_and_approximate_counts_agree(spark, rooms):
    d, _ = rooms
    exact = {r["neighborhood"]: r["posts"] for r in dashboard.common_neighborhoods(spark, d).collect()}
    approximate = {r["neighborhood"]: r["posts"] for r in approx.approx_common_neighborhoods(spark, d).collect()}
    assert approximate == exact  # fewer than 1,000 distinct names: the summary is exact
