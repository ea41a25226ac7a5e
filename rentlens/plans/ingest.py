"""Collection runs: merge parsed pages into the listing store.

Writers take the store's root folder; the store's tables are the state of
the merge (a link is new when no stored row of its category has it), so a
rerun, a replayed page or a restarted stream adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.operators import extract as X
from rentlens.operators.merge import KEY, first_sightings, new_listings, stored_links_among
from rentlens.operators.stats import (
    median_price_per_date as _median_per_date,
    neighborhood_counts as _counts,
    neighborhood_prices,
    posts_per_date as _posts_per_date,
)
from rentlens.operators.enrich import enrich_listings
from rentlens.operators.rank import global_rank
from rentlens.plans.pages import parse_result_pages
from rentlens.schema import COMMON_MIN_POSTS, MIN_PRICE, PARSED_COLUMNS
from rentlens.session import scratch_dir
from rentlens.sources.store import ListingStore
from rentlens.sources.versions import VersionedTable, run_label
from rentlens.sources.tables import read_listings, read_result_pages, read_search_sets


def _incoming(pages: DataFrame, min_price: int) -> DataFrame:
    # Every post with its reason; the merge keeps accepted ones (is_accepted).
    # Repeated page deliveries need no removal: their rows are identical and
    # the first sighting per link picks one of them.
    return X.classified_posts(pages, min_price)


def merge_pages_into(store: ListingStore, pages: DataFrame, label: str = "merge",
                     min_price: int = MIN_PRICE) -> tuple[DataFrame, dict[str, int]]:
    """Insert the unseen links of ``pages`` into ``store``; returns (inserted rows, counts)."""
    return merge_posts_into(store, _incoming(pages, min_price), label)


def merge_posts_into(store: ListingStore, classified: DataFrame, label: str = "merge",
                     materialize: bool = True) -> tuple[DataFrame, dict[str, int]]:
    """Insert the unseen links among already classified posts into ``store``."""
    rows = new_listings(classified, store.keys(), X.is_accepted(), materialize).select(*PARSED_COLUMNS)
    return store.append(rows, label)


def merge_new_listings(spark: SparkSession, tables_dir: str, store_root: str,
                       min_price: int = MIN_PRICE) -> DataFrame:
    """Insert listings from the saved pages whose link is not yet stored; return them.

    Reads pages from ``tables_dir`` and merges into the store at
    ``store_root`` (a missing table counts as empty and is created; nothing
    is written for a category without new rows).
    """
    staged, _ = merge_pages_into(ListingStore(spark, store_root), read_result_pages(spark, tables_dir),
                                 "merge", min_price)
    return staged.select(*PARSED_COLUMNS)


def merge_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many incoming listings each stage of the insert keeps, per category.

    incoming -> new_id (id not stored) -> distinct_id -> new_link (link not
    stored) -> inserted (one per new link). An id is made of its link and the
    day it was collected, so posts are first summed up per id: these rows are
    flagged by two left joins against the stored ids and links, and summed up
    per link, then per category.
    """
    # Checkpointed: several branches below read it.
    seen = (
        parse_result_pages(spark, tables_dir).groupBy("category", "id", "post_link")
        .agg(F.count(F.lit(1)).alias("posts")).checkpoint(eager=True)
    )
    stored = read_listings(spark, tables_dir, "rooms").unionByName(read_listings(spark, tables_dir, "apartments"))
    # Stored ids that end with another day can't arrive now. One row per collection day: bounded by the calendar.
    day = F.right("id", F.lit(10)).alias("_day")
    days = F.broadcast(seen.select(day).distinct())
    stored_ids = (
        stored.select("category", "id", day).join(days, "_day", "left_semi")
        .select("category", "id").distinct().withColumn("_id_stored", F.lit(True))
    )
    stored_links = stored_links_among(stored.select(*KEY), seen).withColumn("_link_stored", F.lit(True))
    flagged = seen.join(stored_ids, ["category", "id"], "left").join(stored_links, KEY, "left")
    new_id = F.col("_id_stored").isNull()
    links = flagged.groupBy(*KEY, "_link_stored").agg(
        F.sum("posts").alias("incoming"),
        F.sum(F.when(new_id, F.col("posts")).otherwise(0)).alias("new_id"),
        F.count(F.when(new_id, F.col("id"))).alias("distinct_id"),
    )
    new_link = F.col("_link_stored").isNull()
    return links.groupBy("category").agg(
        F.sum("incoming").alias("incoming"),
        F.sum("new_id").alias("new_id"),
        F.sum("distinct_id").alias("distinct_id"),
        F.sum(F.when(new_link, F.col("distinct_id")).otherwise(0)).alias("new_link"),
        F.count(F.when(new_link & (F.col("new_id") > 0), F.lit(1))).alias("inserted"),
    )


def backfill_listings(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                      min_price: int = MIN_PRICE) -> DataFrame:
    """Build new rooms and apartments tables from the saved pages alone.

    One batch over every scrape date: the first sighting of each link by
    (scrape_date, page_id, pos). Writes the two tables below ``store_root``
    (a new folder under the checkpoint folder by default) and returns the
    rows written.
    """
    store = ListingStore(spark, store_root or scratch_dir(spark, "backfill"))
    rows = first_sightings(_incoming(read_result_pages(spark, tables_dir), min_price), X.is_accepted()).select(
        *PARSED_COLUMNS
    )
    staged, _ = store.append(rows, "backfill")
    return staged.select(*PARSED_COLUMNS)


def replay_daily_ingest(spark: SparkSession, tables_dir: str, store_root: str,
                        work_root: str | None = None, min_price: int = MIN_PRICE) -> DataFrame:
    """Ingest the saved pages one scrape date at a time, in date order.

    Pages are parsed once into a staging table partitioned by scrape date,
    without the links that the store holds before the first day. Each day then
    reads only its partition and merges against the store as the earlier days
    left it, where only rows collected since the first day can matter any more.
    So the older links are shuffled once and not once a day. Returns every row
    added.
    """
    store = ListingStore(spark, store_root)
    staging = (work_root or scratch_dir(spark, "replay")) + "/incoming"
    posts = X.accepted(X.one_per_post(_incoming(read_result_pages(spark, tables_dir), min_price)))
    posts.join(store.keys(), KEY, "left_anti").write.partitionBy("scrape_date").parquet(staging)
    incoming = spark.read.parquet(staging)
    # One row per distinct collection day: bounded by the calendar.
    days = [r["scrape_date"] for r in incoming.select("scrape_date").distinct().orderBy("scrape_date").collect()]
    added = None
    for day in days:
        todays = incoming.where(F.col("scrape_date") == F.lit(day)).select(*PARSED_COLUMNS)
        rows = new_listings(todays, store.keys(since=days[0])).select(*PARSED_COLUMNS)
        staged, _ = store.append(rows, f"day-{day.isoformat()}")
        added = staged if added is None else added.unionByName(staged)
    if added is None:
        return spark.createDataFrame([], incoming.select(*PARSED_COLUMNS).schema)
    return added.select(*PARSED_COLUMNS)


def run_ingest(spark: SparkSession, tables_dir: str, store_root: str, min_price: int = MIN_PRICE) -> DataFrame:
    """One full collection run over every search; returns per-search counts.

    posts_found counts every result-row post of the search's distinct pages
    (before any filter, the last post included); new_records counts the rows
    this run inserted for that category and region.
    """
    # Pages are parsed once: the classified posts (every post, with its
    # reason) are checkpointed and feed both the merge and the post counts.
    classified = _incoming(read_result_pages(spark, tables_dir), min_price)
    classified = classified.select(*PARSED_COLUMNS, "reason").checkpoint(eager=True)
    store = ListingStore(spark, store_root)
    staged, _ = merge_posts_into(store, classified, "run")
    found = (
        classified.select("category", "region", "page_id", "pos")
        .distinct()
        .groupBy("category", "region")
        .agg(F.count(F.lit(1)).alias("posts_found"))
    )
    added = staged.groupBy("category", "region").agg(F.count(F.lit(1)).alias("new_records"))
    return (
        read_search_sets(spark, tables_dir)
        .select("category", "region")
        .join(found, ["category", "region"], "left")
        .join(added, ["category", "region"], "left")
        .select(
            "category",
            "region",
            F.coalesce("posts_found", F.lit(0)).cast("long").alias("posts_found"),
            F.coalesce("new_records", F.lit(0)).cast("long").alias("new_records"),
        )
    )


STATISTICS_TABLES = (
    "posts_per_date",
    "median_price_per_date",
    "all_time_neighborhood_prices",
    "common_neighborhoods",
    "neighborhood_counts",
)


def refresh_statistics(spark: SparkSession, store_root: str, stats_root: str,
                       previous: DataFrame | None = None, min_posts: int = COMMON_MIN_POSTS) -> DataFrame:
    """Recompute the neighborhood statistics from all stored rooms rows.

    Replaces the five result tables below ``stats_root`` (each a versioned
    table: this run adds the newest version, which readers of
    ``read_statistics`` then see) and returns the per-neighborhood summary
    (posts, rounded median and mean, common flag). ``previous``, a cached
    copy of the old rows, is released first.
    """
    if previous is not None:
        previous.unpersist()
    rows = enrich_listings(ListingStore(spark, store_root).read("rooms"))
    # Only what the statistics read is kept: titles and sizes are costly to work out and to hold.
    rows = rows.select("post_date", "neighborhood", "post_price").persist(StorageLevel.MEMORY_AND_DISK)
    label = run_label()

    def replace(name: str, df: DataFrame) -> DataFrame:
        """Adds the new version of a result table and reads it back."""
        return spark.read.parquet(VersionedTable(spark, f"{stats_root}/{name}").write(df, label))

    try:
        replace("posts_per_date", _posts_per_date(rows))
        replace("median_price_per_date", _median_per_date(rows))
        counts = replace(
            "neighborhood_counts", global_rank(_counts(rows), [F.col("posts").desc(), F.col("neighborhood").asc()])
        )
        summary = replace("neighborhood_summary", neighborhood_prices(rows).withColumn("common", F.col("posts") >= F.lit(min_posts)))
    finally:
        rows.unpersist()
    # The other tables are parts of these two.
    replace("common_neighborhoods", counts.where(F.col("posts") >= min_posts).select("neighborhood", "posts"))
    replace("all_time_neighborhood_prices", summary.select("neighborhood", "median_price", "mean_price"))
    return summary.select("neighborhood", "posts", "median_price", "mean_price", "common")


def read_statistics(spark: SparkSession, stats_root: str, name: str) -> DataFrame:
    """The current version of result table ``name`` written by ``refresh_statistics``."""
    return VersionedTable(spark, f"{stats_root}/{name}").read_latest()


def read_all_statistics(spark: SparkSession, stats_root: str) -> DataFrame:
    """The current rows of the five result tables together, told apart by ``table_name``.

    Columns that a table lacks are null.
    """
    tables = [read_statistics(spark, stats_root, name).withColumn("table_name", F.lit(name)) for name in STATISTICS_TABLES]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return rows.select("table_name", "neighborhood", "post_date", "posts", "median_price", "mean_price", "rank")


def new_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhoods in incoming posts that their category's table has never seen."""
    inc = parse_result_pages(spark, tables_dir)
    per = inc.groupBy("category", "neighborhood").agg(
        F.count(F.lit(1)).alias("posts"), F.min("scrape_date").alias("first_seen")
    )
    stored = (
        read_listings(spark, tables_dir, "rooms").select("category", "neighborhood")
        .unionByName(read_listings(spark, tables_dir, "apartments").select("category", "neighborhood"))
        .where(F.col("neighborhood").isNotNull())
        .distinct()
    )
    return per.join(stored, ["category", "neighborhood"], "left_anti")


def repost_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listings seen again on newer pages at another price.

    Stored rows are first narrowed to links that arrive again (semi join on
    the incoming links), so only those are ordered.
    """
    inc = parse_result_pages(spark, tables_dir).checkpoint(eager=True)
    stored = read_listings(spark, tables_dir, "rooms").unionByName(read_listings(spark, tables_dir, "apartments"))
    stored = stored.join(inc.select(*KEY), KEY, "left_semi")
    first_stored = (
        stored.withColumn(
            "_rn", F.row_number().over(Window.partitionBy(*KEY).orderBy("scrape_date", "id"))
        )
        .where(F.col("_rn") == 1)
        .select(*KEY, F.col("post_price").alias("stored_price"))
    )
    latest = inc.groupBy(*KEY).agg(
        F.max_by(F.struct(F.col("post_price").alias("latest_price"), F.col("scrape_date").alias("seen_on")),
                 F.struct("scrape_date", "page_id", "pos")).alias("_l")
    ).select(*KEY, "_l.latest_price", "_l.seen_on")
    return (
        first_stored.join(latest, KEY)
        .where(F.col("latest_price") != F.col("stored_price"))
        .select(
            *KEY, "stored_price", "latest_price",
            (F.col("latest_price") - F.col("stored_price")).alias("price_change"), "seen_on",
        )
    )
