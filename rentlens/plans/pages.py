"""Saved result pages: extraction, quarantine and delivery checks.

A page delivered twice (same ``page_id``) counts once. Repeated deliveries
are identical, so they are removed after extraction on the small post rows
(or on page ids), never by shuffling page markup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import extract as X
from rentlens.operators.stats import exact_median
from rentlens.schema import MIN_PRICE
from rentlens.session import scratch_dir
from rentlens.sources.fs import path_exists
from rentlens.sources.page_files import read_page_files
from rentlens.sources.tables import read_result_pages, read_search_sets


def classified(spark: SparkSession, tables_dir: str, min_price: int = MIN_PRICE) -> DataFrame:
    """Every post of every page delivery with fields, listing columns and reason."""
    return X.classified_posts(read_result_pages(spark, tables_dir), min_price)


def extract_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post of every distinct page with its raw field texts, unfiltered."""
    return X.raw_posts(X.one_per_post(classified(spark, tables_dir)))


def parse_pages(pages: DataFrame, min_price: int = MIN_PRICE) -> DataFrame:
    """Clean, keyed listings from a DataFrame of pages, one per valid post."""
    return X.accepted(X.one_per_post(X.classified_posts(pages, min_price)))


def parse_result_pages(spark: SparkSession, tables_dir: str, min_price: int = MIN_PRICE) -> DataFrame:
    """Clean, keyed listings from the saved pages, one per valid post."""
    return parse_pages(read_result_pages(spark, tables_dir), min_price)


def parse_page_files(spark: SparkSession, pages_dir: str, min_price: int = MIN_PRICE) -> DataFrame:
    """Clean, keyed listings from pages saved as HTML files, one per valid post."""
    return parse_pages(read_page_files(spark, pages_dir), min_price)


def rejected_posts(pages: DataFrame, min_price: int = MIN_PRICE) -> DataFrame:
    """Posts of ``pages`` that do not become listings, with the first failed rule."""
    return X.rejected(X.one_per_post(X.classified_posts(pages, min_price)))


def quarantine_rejected_posts(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None, min_price: int = MIN_PRICE
) -> DataFrame:
    """Write every rejected post with its reason to a quarantine table; return it.

    Without ``quarantine_dir`` the table goes to a new folder below the
    session's checkpoint folder. Posts that an existing table already holds are
    not written again.
    """
    out = quarantine_dir or scratch_dir(spark, "quarantine")
    posts = rejected_posts(read_result_pages(spark, tables_dir), min_price)
    if path_exists(spark, out):
        posts = posts.join(spark.read.parquet(out).select("page_id", "pos"), ["page_id", "pos"], "left_anti")
    posts.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def _page_post_counts(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id", "category", "region", "scrape_date",
        F.size(X.post_bodies(F.col("html"))).cast("long").alias("n_posts"),
    )


def pages_per_search_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, empty pages and posts per (category, region, scrape_date).

    Post counts are computed per page where the page is read; only
    (keys, page_id, count) rows are shuffled.
    """
    per_page = (
        _page_post_counts(read_result_pages(spark, tables_dir))
        .groupBy("category", "region", "scrape_date", "page_id")
        .agg(F.max("n_posts").alias("n_posts"))
    )
    return per_page.groupBy("category", "region", "scrape_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.when(F.col("n_posts") == 0, 1).otherwise(0)).cast("long").alias("empty_pages"),
        F.sum("n_posts").cast("long").alias("posts"),
    )


def _delivery_digest(pages: DataFrame) -> DataFrame:
    """page_id plus a digest of every column (SHA-256 of the markup)."""
    return pages.select(
        "page_id",
        F.struct(
            "category", "region", "scrape_date",
            F.sha2(F.col("html"), 256).alias("html_sha256"),
            F.length("html").alias("html_length"),
        ).alias("_digest"),
    )


def duplicate_page_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page ids delivered more than once, and whether all copies agree."""
    return (
        _delivery_digest(read_result_pages(spark, tables_dir))
        .groupBy("page_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("_digest").alias("_versions"),
        )
        .where(F.col("deliveries") > 1)
        .select("page_id", "deliveries", (F.col("_versions") == 1).alias("identical"))
    )


NO_RESULTS_ELEMENT = r"(?is)<[a-z][a-z0-9]*\b(?=[^>]*\sclass\s*=\s*(?:\"(?:[^\"]*\s)?ban(?:\s[^\"]*)?\"|'(?:[^']*\s)?ban(?:\s[^']*)?'|ban(?=[\s/>])))"


def page_findings(pages: DataFrame, search_sets: DataFrame) -> DataFrame:
    """(page_id, rule) for every rule a page delivery breaks."""
    known = search_sets.select("category", "region").distinct().withColumn("_known", F.lit(True))
    rows = pages.join(known, ["category", "region"], "left")
    body = X.clean_html(F.col("html"))
    has_posts = F.size(X.post_bodies(F.col("html"))) > 0
    rules = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_search")),
        F.when(
            F.col("category").isNull() | F.col("region").isNull()
            | F.col("scrape_date").isNull() | F.col("html").isNull(),
            F.lit("missing_value"),
        ),
        F.when(F.col("html").isNotNull() & ~has_posts & ~body.rlike(NO_RESULTS_ELEMENT), F.lit("no_result_list")),
    )
    per_row = rows.select("page_id", F.explode(F.array_compact(rules)).alias("rule"))
    conflicts = (
        _delivery_digest(pages)
        .groupBy("page_id")
        .agg(F.count_distinct("_digest").alias("_versions"))
        .where(F.col("_versions") > 1)
        .select("page_id", F.lit("conflicting_copies").alias("rule"))
    )
    return per_row.unionByName(conflicts).distinct()


def validate_result_pages(spark: SparkSession, tables_dir: str, findings_dir: str | None = None) -> DataFrame:
    """Check saved pages before extraction; write the findings table and return it."""
    out = findings_dir or scratch_dir(spark, "page-findings")
    page_findings(read_result_pages(spark, tables_dir), read_search_sets(spark, tables_dir)).write.mode(
        "errorifexists"
    ).parquet(out)
    return spark.read.parquet(out)


def listing_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (category, post_link): first and last day listed, pages, prices, latest price."""
    rows = parse_result_pages(spark, tables_dir)
    return rows.groupBy("category", "post_link").agg(
        F.min("scrape_date").alias("first_seen"),
        F.max("scrape_date").alias("last_seen"),
        F.count_distinct("page_id").alias("pages"),
        F.count_distinct("post_price").alias("prices"),
        F.max_by("post_price", F.struct("scrape_date", "page_id", "pos")).alias("latest_price"),
    )


def listing_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between first and last sighting of the links, per (category, neighborhood)."""
    return lifetimes(parse_result_pages(spark, tables_dir))


def lifetimes(sightings: DataFrame) -> DataFrame:
    """Listings, their lifetimes in days and how many are still listed, per (category, neighborhood).

    A link belongs to the neighborhood of its first sighting. It is still
    listed if it was seen on the last day on which its category was.
    """
    links = (
        sightings.groupBy("category", "post_link")
        .agg(
            F.min_by("neighborhood", F.struct("scrape_date", "page_id", "pos")).alias("neighborhood"),
            F.max("scrape_date").alias("last_seen"),
            F.datediff(F.max("scrape_date"), F.min("scrape_date")).cast("long").alias("days"),
        )
        .checkpoint()
    )
    latest = links.groupBy("category").agg(F.max("last_seen").alias("latest"))
    return (
        links.join(latest, "category")
        .groupBy("category", "neighborhood")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_if(F.col("last_seen") == F.col("latest")).alias("still_listed"),
            exact_median(F.col("days")).alias("median_days"),
            F.avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
        )
    )


def approx_distinct_links_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Pages (exact) and distinct links (HyperLogLog++, relative error ``rsd``) per search day."""
    rows = parse_result_pages(spark, tables_dir)
    return rows.groupBy("category", "scrape_date").agg(
        F.count_distinct("page_id").alias("pages"),
        F.approx_count_distinct("post_link", rsd).alias("links"),
    )
