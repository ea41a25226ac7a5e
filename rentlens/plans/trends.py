"""Rent summaries beyond the dashboard charts: per region, per week, and
outliers that distort the per-neighborhood statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.functions import fold_name, post_date
from rentlens.operators.enrich import enrich_listings
from rentlens.operators.selection import Selection, apply_selection
from rentlens.operators.skew import join_key_stats
from rentlens.operators.stats import exact_median, median_price_per_date, non_null, whole_dollars, with_series_columns
from rentlens.sources.tables import read_listings


def region_rent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and rounded median and mean rent per (category, region), both tables."""
    rows = read_listings(spark, tables_dir, "rooms").unionByName(read_listings(spark, tables_dir, "apartments"))
    return rows.groupBy("category", "region").agg(
        F.count(F.lit(1)).alias("posts"),
        whole_dollars(exact_median(F.col("post_price"))).alias("median_price"),
        whole_dollars(F.avg("post_price")).alias("mean_price"),
    )


def weekly_median_trend(spark: SparkSession, tables_dir: str, table: str = "rooms") -> DataFrame:
    """Exact median rent per neighborhood and week (weeks start on Monday),
    with the change from the neighborhood's previous week that had posts.

    The previous week comes from a window over the weekly aggregates (at most
    one row per neighborhood and week), never over listing rows.
    """
    day = post_date(F.col("post_datetime"))
    # Monday of the day's week by date arithmetic (dayofweek: Sunday = 1), so
    # no session time zone is involved.
    rows = read_listings(spark, tables_dir, table).withColumn(
        "week_start", F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))
    )
    weekly = (
        non_null(rows, "neighborhood", "week_start")
        .groupBy("neighborhood", "week_start")
        .agg(F.count(F.lit(1)).alias("posts"), exact_median(F.col("post_price")).alias("median_price"))
    )
    prev = F.lag("median_price").over(Window.partitionBy("neighborhood").orderBy("week_start"))
    return weekly.withColumn("change", (F.col("median_price") - prev).cast("double"))


def _fences(rows: DataFrame, k: float) -> DataFrame:
    return (
        rows.groupBy("neighborhood")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.percentile(F.col("post_price"), F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
        )
        .select(
            "neighborhood",
            "_rows",
            (F.col("_q")[0] - F.lit(k) * (F.col("_q")[1] - F.col("_q")[0])).cast("double").alias("low_fence"),
            (F.col("_q")[1] + F.lit(k) * (F.col("_q")[1] - F.col("_q")[0])).cast("double").alias("high_fence"),
        )
    )


def rent_without_outliers(spark: SparkSession, tables_dir: str, table: str = "rooms", k: float = 1.5) -> DataFrame:
    """All-time median and mean per neighborhood, with and without the rows
    outside its fences (see ``price_outlier_report``), all rounded to whole
    dollars, halves to even.

    One pass computes the fences, a salted join tags every row, and one
    aggregation yields both versions side by side.
    """
    rows = non_null(read_listings(spark, tables_dir, table), "neighborhood").select("id", "neighborhood", "post_price")
    tagged = join_key_stats(rows, _fences(rows, k), "neighborhood", "_rows", ["id"])
    inside = F.col("post_price").between(F.col("low_fence"), F.col("high_fence"))
    kept = F.when(inside, F.col("post_price"))
    return tagged.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(kept).alias("kept_posts"),
        whole_dollars(exact_median(F.col("post_price"))).alias("median_price"),
        whole_dollars(F.avg("post_price")).alias("mean_price"),
        whole_dollars(exact_median(kept)).alias("kept_median_price"),
        whole_dollars(F.avg(kept)).alias("kept_mean_price"),
    )


def neighborhood_canonical_names(spark: SparkSession, tables_dir: str, table: str = "rooms") -> DataFrame:
    """Every raw neighborhood spelling with the canonical spelling of its group.

    Spellings that agree after folding case and white space form a group;
    its canonical name is the spelling with the most rows (ties by binary
    string order). The window ranks per-spelling counts, at most a handful
    of rows per group, never listing rows.
    """
    rows = read_listings(spark, tables_dir, table).where(F.col("neighborhood").isNotNull())
    spellings = rows.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("posts")).withColumn(
        "folded", fold_name(F.col("neighborhood"))
    )
    best = F.first("neighborhood").over(
        Window.partitionBy("folded").orderBy(F.col("posts").desc(), F.col("neighborhood").asc())
    )
    return spellings.select("neighborhood", "folded", "posts", best.alias("canonical"))


def canonical_neighborhood_prices(spark: SparkSession, tables_dir: str, table: str = "rooms") -> DataFrame:
    """All-time posts, median and mean rent per canonical neighborhood name.

    Rows take the canonical spelling of their variant group (see
    ``neighborhood_canonical_names``) through a join that splits hot
    neighborhoods across tasks, then aggregate per canonical name; figures
    are rounded to whole dollars, halves to even.
    """
    rows = non_null(read_listings(spark, tables_dir, table), "neighborhood").select("id", "neighborhood", "post_price")
    names = neighborhood_canonical_names(spark, tables_dir, table).select("neighborhood", "posts", "canonical")
    return (
        join_key_stats(rows, names, "neighborhood", "posts", ["id"])
        .groupBy(F.col("canonical").alias("neighborhood"))
        .agg(
            F.count_distinct("neighborhood").alias("spellings"),
            F.count(F.lit(1)).alias("posts"),
            whole_dollars(exact_median(F.col("post_price"))).alias("median_price"),
            whole_dollars(F.avg("post_price")).alias("mean_price"),
        )
    )


def canonical_daily_median_series(
    spark: SparkSession, tables_dir: str, neighborhoods=None, price_low=None, price_high=None, sizes=None, table: str = "rooms"
) -> DataFrame:
    """Daily exact median rent of each selected place, all its spellings together.

    A selected name stands for every spelling that agrees with it after
    folding case and white space. Medians are computed per folded name; only
    these results are joined to the canonical names.
    """
    sel = Selection.of(neighborhoods, price_low, price_high, sizes)
    selected = F.col("folded").isin([fold_name(F.lit(name)) for name in sel.neighborhoods])
    rows = enrich_listings(read_listings(spark, tables_dir, table)).withColumn("folded", fold_name(F.col("neighborhood")))
    kept = apply_selection(rows.where(selected), sel, neighborhoods=False)
    medians = median_price_per_date(kept.withColumn("neighborhood", F.col("folded")))
    names = neighborhood_canonical_names(spark, tables_dir, table).where(selected).select("folded", "canonical").distinct()
    return with_series_columns(medians.join(names, F.col("neighborhood") == F.col("folded"))).select(
        F.col("canonical").alias("neighborhood"), "post_date", "median_price", "post_date_delta", "format_date"
    )


def price_outlier_report(spark: SparkSession, tables_dir: str, table: str = "rooms", k: float = 1.5) -> DataFrame:
    """Rows priced outside their neighborhood's fences q1 - k*IQR .. q3 + k*IQR.

    Quartiles are exact (linear interpolation between neighboring values);
    the per-neighborhood fences join back to the rows, hot neighborhoods
    split across tasks.
    """
    rows = non_null(read_listings(spark, tables_dir, table), "neighborhood").select("id", "neighborhood", "post_price")
    return (
        join_key_stats(rows, _fences(rows, k), "neighborhood", "_rows", ["id"])
        .where((F.col("post_price") < F.col("low_fence")) | (F.col("post_price") > F.col("high_fence")))
        .select("id", "neighborhood", "post_price", "low_fence", "high_fence")
    )
