"""Answer logged dashboard selections in bulk.

Each request names neighborhoods, an inclusive price range and sizes. The
listings are first reduced to a count per (neighborhood, size, price). Then
every neighborhood's selections meet its prices in one group, where the
prices are sorted and their counts summed up once per set of sizes. A binary
search in these sums gives a selection's posts, and another the exact median,
so no selection is ever joined to the prices inside its range. The selections
of a popular neighborhood are split among several groups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.skew import split_hot_keys
from rentlens.plans.dashboard import enriched
from rentlens.sources.tables import read_view_requests


def price_counts(listings: DataFrame) -> DataFrame:
    """Rows per (neighborhood, size, post_price)."""
    return (
        listings.where(F.col("neighborhood").isNotNull() & F.col("post_price").isNotNull())
        .groupBy("neighborhood", "size", "post_price")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def meet_selections(requests: DataFrame, listed: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``answer`` of each neighborhood's selections and its rows of ``listed``.

    The selections have a row per request and distinct neighborhood, with
    ``price_low``, ``price_high`` and ``_sizes`` (null if the range is empty).
    ``listed`` should be bounded by the different prices of a neighborhood: a
    group holds all of them, and popular neighborhoods have several groups.
    """
    asked = requests.dropDuplicates(["request_id"]).select(
        "request_id", "price_low", "price_high",
        F.when(F.col("price_low") <= F.col("price_high"), F.array_sort(F.array_distinct("sizes"))).alias("_sizes"),
        F.explode(F.array_distinct("neighborhoods")).alias("neighborhood"),
    )
    counts = asked.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("_requests")).checkpoint()
    listed = listed.join(counts.select("neighborhood"), "neighborhood", "left_semi")
    asked, listed = split_hot_keys(asked, listed, ["neighborhood"], counts, "_requests", ["request_id"], hot_fraction=0.02, buckets=16)
    group = ["neighborhood", "_salt"]
    return asked.groupBy(*group).cogroup(listed.groupBy(*group)).applyInArrow(answer, schema)


def rows_by_sizes(asked: pa.Table) -> dict[tuple[str, ...], np.ndarray]:
    """Numbers of the selections with each set of sizes, without those that nothing can match."""
    rows = defaultdict(list)
    for row, sizes in enumerate(asked["_sizes"].to_pylist()):
        if sizes:
            rows[tuple(sizes)].append(row)
    return {sizes: np.array(found) for sizes, found in rows.items()}


def price_range(asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest price of each selection."""
    low, high = (asked[c].fill_null(0).to_numpy() for c in ("price_low", "price_high"))
    return low, high


def of_sizes(listed: pa.Table, sizes: tuple[str, ...]) -> np.ndarray:
    """Whether each row of ``listed`` has one of the ``sizes``."""
    return pc.is_in(listed["size"], value_set=pa.array(sizes, listed["size"].type)).to_numpy()


def counts_within(prices: pa.Table, sizes: tuple[str, ...], low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """For ``prices`` in ascending order: those of the ``sizes``, the posts before each (and all), and each range's posts before and inside it."""
    chosen = of_sizes(prices, sizes)
    price = prices["post_price"].to_numpy()[chosen]
    before = np.concatenate([[0], np.cumsum(prices["_n"].to_numpy()[chosen])]).astype("int64")
    first = before[np.searchsorted(price, low)]
    return price, before, first, before[np.searchsorted(price, high, "right")] - first


def _posts_and_median(asked: pa.Table, prices: pa.Table) -> pa.Table:
    prices = prices.sort_by("post_price")
    low, high = price_range(asked)
    posts, median = np.zeros(len(asked), "int64"), np.zeros(len(asked))
    for sizes, rows in rows_by_sizes(asked).items():
        price, before, first, n = counts_within(prices, sizes, low[rows], high[rows])
        rows, first, n = rows[n > 0], first[n > 0], n[n > 0]
        posts[rows] = n
        for middle in ((n - 1) // 2, n // 2):
            median[rows] += 0.5 * price[np.searchsorted(before, first + middle, "right") - 1]
    return pa.table({
        "request_id": asked["request_id"], "neighborhood": asked["neighborhood"],
        "posts": pa.array(posts), "median_price": pa.array(median, mask=posts == 0),
    })


def answer_requests(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Posts and exact median rent per (request_id, selected neighborhood).

    Pairs whose range is empty or inverted, whose sizes are empty or unknown,
    or whose neighborhood has no listing in range come out with 0 posts and a
    null median.
    """
    schema = "request_id long, neighborhood string, posts long, median_price double"
    return meet_selections(requests, price_counts(listings), _posts_and_median, schema)


def answer_view_requests(spark: SparkSession, tables_dir: str, table: str = "rooms") -> DataFrame:
    """Every logged selection answered over the stored table."""
    return answer_requests(read_view_requests(spark, tables_dir), enriched(spark, tables_dir, table))
