"""Continuous ingest of result pages with Structured Streaming.

Pages land as Parquet files in a folder; each micro-batch is merged into the
listing store exactly as a batch run would merge it. The store's tables are
the merge state (deduplication never expires, so streaming state with a
watermark would readmit old links), which also makes replays harmless:

* a micro-batch's new rows are staged under a name fixed by its batch id, so
  a replay after a crash reuses them instead of recomputing them;
* a batch that was published to its end is marked and not published again;
  otherwise publishing reused rows skips links the table already holds, so
  rows written just before a crash are not appended again.

Progress is recorded in the stream checkpoint; pages are consumed in file
order, one file at a time when ``max_files_per_trigger`` is 1.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators import extract as X
from rentlens.operators.merge import new_listings, unseen
from rentlens.operators.stats import median_price_per_date, posts_per_date
from rentlens.operators.enrich import enrich_listings
from rentlens.schema import LISTING_SCHEMA, MIN_PRICE, PARSED_COLUMNS, RAW_POST_COLUMNS
from rentlens.sources.store import ListingStore
from rentlens.sources.tables import spread, stream_result_pages
from rentlens.sources.versions import VersionedTable

BatchHook = Callable[[SparkSession, ListingStore, DataFrame, int], None]


def batch_label(spark: SparkSession, batch_id: int) -> str:
    """Names a micro-batch: batch numbers begin anew with each checkpoint, the stream's id is its own."""
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    return f"{stream}-{batch_id:012d}"


def merge_micro_batch(
    spark: SparkSession, store: ListingStore, pages: DataFrame, batch_id: int, min_price: int = MIN_PRICE
) -> DataFrame:
    """Merge one micro-batch of pages into ``store``; returns the rows it adds."""
    label = f"stream-{batch_label(spark, batch_id)}"
    staged = store.staged_once(label)
    if staged is not None:  # a replay: its first attempt may have published some of the rows
        store.publish_once(staged, label, replay=True)
        return staged
    pages = spread(pages)
    rows = new_listings(X.classified_posts(pages, min_price), store.keys(), X.is_accepted()).select(*PARSED_COLUMNS)
    staged = store.stage_once(rows, label)
    store.publish_once(staged, label, replay=False)
    return staged


def start_page_ingest(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    min_price: int = MIN_PRICE,
    after_batch: BatchHook | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the page stream; returns the running query.

    ``available_now`` consumes what has landed and stops; otherwise the
    stream polls every ``processing_time`` (e.g. "1 hour"). ``after_batch``
    runs after each micro-batch is merged (used to refresh statistics).
    """
    store = ListingStore(spark, store_root)

    def run(batch: DataFrame, batch_id: int) -> None:
        staged = merge_micro_batch(spark, store, batch, batch_id, min_price)
        if after_batch is not None:
            after_batch(spark, store, staged, batch_id)

    writer = (
        stream_result_pages(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint_dir)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_page_ingest(spark: SparkSession, landing_dir: str, store_root: str, checkpoint_dir: str, **kw) -> DataFrame:
    """Consume every landed page, then return both stored tables together."""
    query = start_page_ingest(spark, landing_dir, store_root, checkpoint_dir, available_now=True, **kw)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return ListingStore(spark, store_root).read_all()


def stream_new_record_counts(store_root: str, spark: SparkSession) -> DataFrame:
    """Rows the page stream inserted, per (category, scrape_date)."""
    staged = ListingStore(spark, store_root).read_batches("stream-")
    return staged.groupBy("category", "scrape_date").agg(F.count(F.lit(1)).alias("new_records"))


def median_refresher(stats_dir: str) -> BatchHook:
    """After each micro-batch, add a new version of the per-day medians of all
    rooms rows to the versioned table ``stats_dir`` (read it with
    ``read_current``).

    Only the (post_date, neighborhood) groups the batch added rows to can
    change, so only those are recomputed, exactly, from all their rooms rows
    (a semi join against the touched keys, which are batch-sized); every
    other group is carried over from the previous version. The first
    version is computed from the whole table.
    """

    def refresh(spark: SparkSession, store: ListingStore, staged: DataFrame, batch_id: int) -> None:
        table = VersionedTable(spark, stats_dir)
        label = batch_label(spark, batch_id)
        if table.version_path(label):
            return
        cols = ["post_date", "neighborhood", "median_price"]
        rooms = enrich_listings(store.read("rooms"))
        previous = table.latest_path()
        if previous is None:
            medians = median_price_per_date(rooms).select(*cols)
        else:
            keys = ["post_date", "neighborhood"]
            touched = (
                enrich_listings(staged.where(F.col("category") == "rooms"))
                .select(*keys)
                .where(F.col("post_date").isNotNull() & F.col("neighborhood").isNotNull())
                .distinct()
            )
            recomputed = median_price_per_date(rooms.join(touched, keys, "left_semi")).select(*cols)
            kept = spark.read.parquet(previous).join(touched, keys, "left_anti").select(*cols)
            medians = kept.unionByName(recomputed)
        table.write(medians, label)

    return refresh


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete version of a table a stream keeps replacing."""
    return VersionedTable(spark, table_dir).read_latest()


def start_rejected_posts(
    spark: SparkSession, landing_dir: str, quarantine_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, min_price: int = MIN_PRICE,
) -> StreamingQuery:
    """Quarantine rejected posts as pages stream in.

    The quarantine is a folder of per-batch versions: each micro-batch adds
    one (a replayed batch finds its complete version and adds nothing) and
    skips posts that earlier batches already quarantined, so a page
    delivered again adds no rows.
    """
    table = VersionedTable(spark, quarantine_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(spark, batch_id)
        if table.version_path(label):
            return
        rejected = X.rejected(X.one_per_post(X.classified_posts(spread(batch), min_price)))
        earlier = table.read_all()
        if earlier is not None:
            rejected = unseen(rejected.checkpoint(), earlier, ["page_id", "pos"])
        table.write(rejected, label)

    return (
        stream_result_pages(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Every quarantined post, from all batch versions."""
    rows = VersionedTable(spark, quarantine_dir).read_all()
    if rows is None:
        raise FileNotFoundError(f"no quarantined batch below {quarantine_dir}")
    return rows.select(*RAW_POST_COLUMNS, "reason")


def start_daily_post_counts(
    spark: SparkSession, rooms_dir: str, counts_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-day neighborhood post counts current as rooms rows are appended.

    A running count per (post_date, neighborhood) is kept in the stream's
    state (bounded by days times neighborhoods); there is no watermark, so
    rows for old dates still count. Each micro-batch adds the full current
    result as a new version of the counts table (read it with
    ``read_current``).
    """
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    counts = posts_per_date(enrich_listings(reader.parquet(rooms_dir)))

    table = VersionedTable(spark, counts_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select("post_date", "neighborhood", "posts"), batch_label(spark, batch_id))

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
