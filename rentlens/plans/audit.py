"""Checks and summaries over the stored listing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.functions import fold_name, listing_id, post_date
from rentlens.operators.skew import join_key_stats
from rentlens.schema import MIN_PRICE
from rentlens.session import scratch_dir
from rentlens.sources.tables import read_listings


def _both(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listings(spark, tables_dir, "rooms").unionByName(read_listings(spark, tables_dir, "apartments"))


def links_in_both_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links stored both as a room and as a whole apartment.

    Each side is reduced to one row per link before the join.
    """

    def per_link(table: str, prefix: str) -> DataFrame:
        return read_listings(spark, tables_dir, table).groupBy("post_link").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.min("scrape_date").alias(f"first_{prefix}_date"),
        )

    return per_link("rooms", "rooms").join(per_link("apartments", "apartments"), "post_link").select(
        "post_link", "rooms_rows", "apartments_rows", "first_rooms_date", "first_apartments_date"
    )


def daily_new_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (category, region, scrape_date), and how many carry a first-time link.

    A row is first-time when no row of its table has the same link on an
    earlier scrape date. Rows are first counted per link, region and date, so
    the window over a link holds one row for each of its days, not its copies.
    """
    day = ["category", "region", "scrape_date"]
    counts = _both(spark, tables_dir).groupBy(*day, "post_link").agg(F.count(F.lit(1)).alias("_rows"))
    first = F.min("scrape_date").over(Window.partitionBy("category", "post_link"))
    return (
        counts.withColumn("_first", first)
        .groupBy(*day)
        .agg(
            F.sum("_rows").alias("rows"),
            F.sum(F.when(F.col("scrape_date") == F.col("_first"), F.col("_rows")).otherwise(0)).alias("first_links"),
        )
    )


def scrape_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (category, days from post date to scrape date)."""
    lag = F.datediff(F.col("scrape_date"), post_date(F.col("post_datetime"))).cast("long")
    return _both(spark, tables_dir).groupBy("category", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def neighborhood_name_variants(spark: SparkSession, tables_dir: str, table: str = "rooms") -> DataFrame:
    """Names that differ only in case or white space, with their spelling count."""
    rows = read_listings(spark, tables_dir, table).where(F.col("neighborhood").isNotNull())
    return (
        rows.groupBy(fold_name(F.col("neighborhood")).alias("folded"))
        .agg(F.count_distinct("neighborhood").alias("spellings"), F.count(F.lit(1)).alias("posts"))
        .where(F.col("spellings") >= 2)
    )


def stored_listing_findings(listings: DataFrame, table_name: str, min_price: int = MIN_PRICE) -> DataFrame:
    """(table_name, id, rule, post_link) for every rule a stored row breaks."""
    first = listings.groupBy("post_link").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.struct("scrape_date", "id")).alias("_first")
    ).where("_rows > 1")
    rows = join_key_stats(listings, first, "post_link", "_rows", ["id"], how="left")
    repeated = F.struct("scrape_date", "id") != F.col("_first")
    rules = F.array(
        F.when(repeated, F.lit("repeated_link")),
        F.when(
            ~F.coalesce(F.col("id") == listing_id(F.col("post_link"), F.col("scrape_date")), F.lit(False)),
            F.lit("id_mismatch"),
        ),
        F.when(
            F.col("neighborhood").isNull() | F.col("post_title_text").isNull() | F.col("post_datetime").isNull(),
            F.lit("missing_value"),
        ),
        F.when(F.col("post_price") < F.lit(min_price), F.lit("below_floor")),
    )
    return rows.select(
        F.lit(table_name).alias("table_name"), "id", F.explode(F.array_compact(rules)).alias("rule"), "post_link"
    )


def validate_stored_listings(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Report stored rows that break the ingest's rules; writes the report table."""
    out = report_dir or scratch_dir(spark, "listing-findings")
    findings = stored_listing_findings(read_listings(spark, tables_dir, "rooms"), "rooms").unionByName(
        stored_listing_findings(read_listings(spark, tables_dir, "apartments"), "apartments")
    )
    findings.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
