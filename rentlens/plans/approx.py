"""Approximate statistics for very large tables, with stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import post_date
from rentlens.schema import COMMON_MIN_POSTS
from rentlens.sources.tables import read_listings

# percentile_approx accuracy: rank error at most 1/ACCURACY of the group size,
# and exact for groups of up to ACCURACY rows.
ACCURACY = 1000


def approx_common_neighborhoods(
    spark: SparkSession, tables_dir: str, table: str = "rooms",
    min_posts: int = COMMON_MIN_POSTS, relative_error: float = 0.001,
) -> DataFrame:
    """Neighborhoods with about ``min_posts`` or more rows, from a bounded summary.

    The summary tracks ten names for every ``1 / relative_error``, which keeps
    each estimate within ``relative_error * n`` of the true count for n rows
    (exact while it can track all names); names estimated at ``min_posts`` or
    more are reported.
    """
    tracked = math.ceil(10 / relative_error)
    rows = read_listings(spark, tables_dir, table).where(F.col("neighborhood").isNotNull())
    return (
        frequent_names(rows, "neighborhood", tracked)
        .where(F.col("posts") >= F.lit(min_posts))
        .withColumnRenamed("name", "neighborhood")
    )


def frequent_names(rows: DataFrame, column: str, tracked: int) -> DataFrame:
    """``name`` and estimated ``posts`` of the most frequent values of ``column``, at most ``tracked``."""
    top = rows.agg(F.expr(f"approx_top_k({column}, {tracked}, {tracked})").alias("top"))
    return top.select(F.inline("top")).toDF("name", "posts")


def approx_daily_median_series(spark: SparkSession, tables_dir: str, table: str = "rooms") -> DataFrame:
    """Exact post count and approximate median rent per (post_date, neighborhood)."""
    rows = read_listings(spark, tables_dir, table).withColumn("post_date", post_date(F.col("post_datetime")))
    return (
        rows.where(F.col("post_date").isNotNull() & F.col("neighborhood").isNotNull())
        .groupBy("post_date", "neighborhood")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.percentile_approx("post_price", 0.5, ACCURACY).cast("double").alias("median_price"),
        )
    )


def approx_neighborhood_quartiles(spark: SparkSession, tables_dir: str, table: str = "rooms") -> DataFrame:
    """Exact post count and approximate rent quartiles per neighborhood."""
    q = F.percentile_approx("post_price", [0.25, 0.5, 0.75], ACCURACY)
    return (
        read_listings(spark, tables_dir, table)
        .where(F.col("neighborhood").isNotNull())
        .groupBy("neighborhood")
        .agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
        .select(
            "neighborhood", "posts",
            F.col("_q")[0].cast("long").alias("p25"),
            F.col("_q")[1].cast("long").alias("p50"),
            F.col("_q")[2].cast("long").alias("p75"),
        )
    )
