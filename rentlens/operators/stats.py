"""Exact rent statistics per group.

Medians are exact (the middle value, or the mean of the two middle values).
Spark's ``percentile`` keeps, per group, a map from each distinct value to
its count, and merges partial maps across partitions. Rents are whole
dollars, so a group's state is bounded by its number of distinct prices, not
by its row count: a neighborhood holding a third of all rows still has a
small aggregation buffer, and no group's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions import days_since, format_iso_date
from rentlens.schema import COMMON_MIN_POSTS


def exact_median(value: Column) -> Column:
    """Exact median; the mean of the two middle values for an even count."""
    return F.percentile(value, F.lit(0.5)).cast("double")


def whole_dollars(value: Column) -> Column:
    """Round to whole dollars, halves to even (1000.5 -> 1000, 1001.5 -> 1002)."""
    return F.bround(value, 0).cast("double")


def non_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def posts_per_date(enriched: DataFrame) -> DataFrame:
    """Post count per (post_date, neighborhood); null keys form no group."""
    return (
        non_null(enriched, "post_date", "neighborhood")
        .groupBy("post_date", "neighborhood")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def median_price_per_date(enriched: DataFrame) -> DataFrame:
    """Exact, unrounded median rent per (post_date, neighborhood)."""
    return (
        non_null(enriched, "post_date", "neighborhood")
        .groupBy("post_date", "neighborhood")
        .agg(exact_median(F.col("post_price")).alias("median_price"))
    )


def with_series_columns(df: DataFrame) -> DataFrame:
    """Add the day offset from the series start and the ISO date text."""
    return df.withColumns(
        {
            "post_date_delta": days_since(F.col("post_date")),
            "format_date": format_iso_date(F.col("post_date")),
        }
    )


def neighborhood_prices(listings: DataFrame) -> DataFrame:
    """Per non-null neighborhood: posts, rounded exact median and mean."""
    return (
        non_null(listings, "neighborhood")
        .groupBy("neighborhood")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            whole_dollars(exact_median(F.col("post_price"))).alias("median_price"),
            whole_dollars(F.avg("post_price")).alias("mean_price"),
        )
    )


def neighborhood_counts(listings: DataFrame) -> DataFrame:
    """Row count of every non-null neighborhood (exact strings)."""
    return (
        non_null(listings, "neighborhood")
        .groupBy("neighborhood")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def common_neighborhoods(listings: DataFrame, min_posts: int = COMMON_MIN_POSTS) -> DataFrame:
    """Neighborhoods with at least ``min_posts`` rows."""
    return neighborhood_counts(listings).where(F.col("posts") >= F.lit(min_posts))


def common_price_stat(
    enriched: DataFrame,
    keep: Column,
    stat: str,
    min_posts: int = COMMON_MIN_POSTS,
) -> DataFrame:
    """Rounded median or mean of the kept rows of every common neighborhood.

    Commonness counts every row of the table, before ``keep`` filters; the
    statistic uses only rows where ``keep`` holds. Both come out of one
    aggregation (the statistic ignores rows whose value is masked to null),
    so there is no join between the threshold and the filtered rows.
    """
    kept_price = F.when(keep, F.col("post_price"))
    value = exact_median(kept_price) if stat == "median" else F.avg(kept_price)
    return (
        non_null(enriched, "neighborhood")
        .groupBy("neighborhood")
        .agg(
            F.count(F.lit(1)).alias("_all"),
            F.count(kept_price).alias("_kept"),
            whole_dollars(value).alias("post_price"),
        )
        .where((F.col("_all") >= F.lit(min_posts)) & (F.col("_kept") > 0))
        .select("neighborhood", "post_price")
    )


def price_histogram(listings: DataFrame, width: int) -> DataFrame:
    """Rows per (neighborhood, half-open price bin of ``width`` dollars)."""
    start = (F.floor(F.col("post_price") / F.lit(width)) * F.lit(width)).cast("long")
    return (
        non_null(listings, "neighborhood")
        .groupBy("neighborhood", start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("posts"))
        .withColumn("bin_end", F.col("bin_start") + F.lit(width))
        .select("neighborhood", "bin_start", "bin_end", "posts")
    )
