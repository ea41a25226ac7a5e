"""Rent dashboard queries over a stored listing table.

Every chart of the dashboard is one function here. The selection parameters
default to the dashboard's initial state: three neighborhoods, rents from
1000 to 2000 inclusive and all seven size labels. Each chart ignores the
parts of the selection the dashboard ignores:

====================================  ======  =====  =============  ==========
chart                                 price   sizes  neighborhoods  >=30 posts
====================================  ======  =====  =============  ==========
daily_post_series, daily_median_...   yes     yes    yes            no
selected_median_rent, ..._mean_rent   no      no     yes            no
common_median_rent, common_mean_rent  no      yes    no             yes
rent_distribution, recent_posts       yes     yes    yes            no
====================================  ======  =====  =============  ==========

``table`` chooses ``rooms`` (the default) or ``apartments``; the
``apartment_*`` functions are the same charts over whole apartments.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.operators.enrich import enrich_listings
from rentlens.operators.rank import bounded_rank, global_rank
from rentlens.operators.selection import Selection, apply_selection, in_sizes
from rentlens.operators.skew import join_key_stats
from rentlens.operators.stats import (
    common_neighborhoods as _common,
    common_price_stat,
    exact_median,
    median_price_per_date as _median_per_date,
    neighborhood_counts as _counts,
    neighborhood_prices,
    non_null,
    posts_per_date as _posts_per_date,
    price_histogram,
    whole_dollars,
    with_series_columns,
)
from rentlens.schema import COMMON_MIN_POSTS, DEFAULT_BIN_WIDTH, ENRICHED_COLUMNS
from rentlens.sources.tables import read_listings

RECENT_POST_COLUMNS = [
    "id",
    "region",
    "post_datetime",
    "neighborhood",
    "post_title_text",
    "post_price",
    "post_link",
    "post_date",
    "size",
]


def enriched(spark: SparkSession, tables_dir: str, table: str = "rooms") -> DataFrame:
    """A stored table read with its declared schema, plus post date and size."""
    return enrich_listings(read_listings(spark, tables_dir, table)).select(*ENRICHED_COLUMNS)


def load_enriched_rooms(spark: SparkSession, tables_dir: str, table: str = "rooms") -> DataFrame:
    """The enriched rooms table, kept for the dashboard's repeated queries.

    Persisted in memory with disk spill; a lost executor's blocks are rebuilt
    from the short scan-and-project lineage. Call ``unpersist()`` (or
    ``refresh_statistics``) when the table changes.
    """
    return enriched(spark, tables_dir, table).persist(StorageLevel.MEMORY_AND_DISK)


def _sel(neighborhoods, price_low, price_high, sizes) -> Selection:
    return Selection.of(neighborhoods, price_low, price_high, sizes)


def daily_post_series(
    spark, tables_dir, neighborhoods=None, price_low=None, price_high=None, sizes=None, table="rooms", ordered=False
) -> DataFrame:
    """Daily post counts of each selected neighborhood; days without posts have no row.

    ``ordered`` sorts them by date, then neighborhood, as a chart draws them.
    """
    rows = apply_selection(enriched(spark, tables_dir, table), _sel(neighborhoods, price_low, price_high, sizes))
    series = with_series_columns(_posts_per_date(rows)).select(
        "neighborhood", "post_date", "posts", "post_date_delta", "format_date"
    )
    return series.orderBy("post_date", "neighborhood") if ordered else series


def daily_median_series(
    spark, tables_dir, neighborhoods=None, price_low=None, price_high=None, sizes=None, table="rooms", ordered=False
) -> DataFrame:
    """Daily exact median rent of each selected neighborhood (the main chart).

    ``ordered`` sorts them by date, then neighborhood, as a chart draws them.
    """
    rows = apply_selection(enriched(spark, tables_dir, table), _sel(neighborhoods, price_low, price_high, sizes))
    series = with_series_columns(_median_per_date(rows)).select(
        "neighborhood", "post_date", "median_price", "post_date_delta", "format_date"
    )
    return series.orderBy("post_date", "neighborhood") if ordered else series


def _selected_stat(spark, tables_dir, neighborhoods, stat: str, table: str) -> DataFrame:
    sel = _sel(neighborhoods, None, None, None)
    rows = apply_selection(enriched(spark, tables_dir, table), sel, price=False, sizes=False)
    value = exact_median(F.col("post_price")) if stat == "median" else F.avg("post_price")
    agg = rows.groupBy("neighborhood").agg(whole_dollars(value).alias("post_price"))
    # At most one row per selected name, so one ordered window is bounded.
    return bounded_rank(agg, [F.col("post_price").asc(), F.col("neighborhood").asc()])


def selected_median_rent(spark, tables_dir, neighborhoods=None, table="rooms") -> DataFrame:
    """All-time median of each selected neighborhood, rounded, ranked cheapest first."""
    return _selected_stat(spark, tables_dir, neighborhoods, "median", table)


def selected_mean_rent(spark, tables_dir, neighborhoods=None, table="rooms") -> DataFrame:
    """All-time mean of each selected neighborhood, rounded, ranked cheapest first."""
    return _selected_stat(spark, tables_dir, neighborhoods, "mean", table)


def _common_stat(spark, tables_dir, sizes, stat, table, min_posts) -> DataFrame:
    sel = _sel(None, None, None, sizes)
    agg = common_price_stat(
        enriched(spark, tables_dir, table), in_sizes(F.col("size"), sel.sizes), stat, min_posts
    )
    return global_rank(agg, [F.col("post_price").asc(), F.col("neighborhood").asc()])


def common_median_rent(spark, tables_dir, sizes=None, table="rooms", min_posts=COMMON_MIN_POSTS) -> DataFrame:
    """Median rent (selected sizes) of every neighborhood with >= 30 posts in the whole table."""
    return _common_stat(spark, tables_dir, sizes, "median", table, min_posts)


def common_mean_rent(spark, tables_dir, sizes=None, table="rooms", min_posts=COMMON_MIN_POSTS) -> DataFrame:
    """Mean rent (selected sizes) of every neighborhood with >= 30 posts in the whole table."""
    return _common_stat(spark, tables_dir, sizes, "mean", table, min_posts)


def rent_distribution(
    spark, tables_dir, neighborhoods=None, price_low=None, price_high=None, sizes=None,
    width: int = DEFAULT_BIN_WIDTH, table="rooms",
) -> DataFrame:
    """Histogram of selected rents per neighborhood, half-open bins of ``width``."""
    rows = apply_selection(enriched(spark, tables_dir, table), _sel(neighborhoods, price_low, price_high, sizes))
    return price_histogram(rows, width)


def _recent(spark, tables_dir, neighborhoods, price_low, price_high, sizes, table) -> DataFrame:
    rows = apply_selection(enriched(spark, tables_dir, table), _sel(neighborhoods, price_low, price_high, sizes))
    return global_rank(
        rows.select(*RECENT_POST_COLUMNS),
        [F.col("post_datetime").desc(), F.col("id").asc()],
    )


def recent_posts(
    spark, tables_dir, neighborhoods=None, price_low=None, price_high=None, sizes=None, table="rooms"
) -> DataFrame:
    """Every matching listing, newest first (rank 1 is the newest); no limit."""
    return _recent(spark, tables_dir, neighborhoods, price_low, price_high, sizes, table)


# Whole-table result tables behind the dashboard.


def posts_per_date(spark, tables_dir, table="rooms") -> DataFrame:
    """Post count per (post_date, neighborhood) over the whole table."""
    return _posts_per_date(enriched(spark, tables_dir, table)).select("post_date", "neighborhood", "posts")


def median_price_per_date(spark, tables_dir, table="rooms") -> DataFrame:
    """Exact median rent per (post_date, neighborhood) over the whole table."""
    return _median_per_date(enriched(spark, tables_dir, table)).select(
        "post_date", "neighborhood", "median_price"
    )


def all_time_neighborhood_prices(spark, tables_dir, table="rooms") -> DataFrame:
    """Rounded all-time median and mean rent of every neighborhood."""
    return neighborhood_prices(read_listings(spark, tables_dir, table)).select(
        "neighborhood", "median_price", "mean_price"
    )


def common_neighborhoods(spark, tables_dir, table="rooms", min_posts=COMMON_MIN_POSTS) -> DataFrame:
    """Neighborhoods with at least ``min_posts`` stored rows."""
    return _common(read_listings(spark, tables_dir, table), min_posts)


def neighborhood_counts(spark, tables_dir, table="rooms") -> DataFrame:
    """Row count of every neighborhood, ranked by frequency (ties by name)."""
    return global_rank(
        _counts(read_listings(spark, tables_dir, table)),
        [F.col("posts").desc(), F.col("neighborhood").asc()],
    )


def distinct_sizes(spark, tables_dir, table="rooms") -> DataFrame:
    """Size labels present in the table, with their row counts."""
    return enriched(spark, tables_dir, table).groupBy("size").agg(F.count(F.lit(1)).alias("posts"))


def price_histogram_all(spark, tables_dir, width: int = DEFAULT_BIN_WIDTH, table="rooms") -> DataFrame:
    """Rent histogram of every neighborhood over the whole table."""
    return price_histogram(read_listings(spark, tables_dir, table), width)


def daily_size_mix(spark, tables_dir, table="rooms") -> DataFrame:
    """Posts per (post_date, size) and their share of that day's posts.

    The day total is a window over the already aggregated rows (at most
    seven per day), so the raw rows are shuffled once.
    """
    per = (
        non_null(enriched(spark, tables_dir, table), "post_date")
        .groupBy("post_date", "size")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    total = F.sum("posts").over(Window.partitionBy("post_date"))
    return per.withColumn("share", (F.col("posts") / total).cast("double"))


def daily_median_by_size(
    spark, tables_dir, neighborhoods=None, price_low=None, price_high=None, table="rooms"
) -> DataFrame:
    """Daily median rent per selected neighborhood and size, within a price range."""
    rows = apply_selection(
        enriched(spark, tables_dir, table), _sel(neighborhoods, price_low, price_high, None), sizes=False
    )
    return (
        non_null(rows, "post_date")
        .groupBy("neighborhood", "size", "post_date")
        .agg(F.count(F.lit(1)).alias("posts"), exact_median(F.col("post_price")).alias("median_price"))
    )


def median_rent_by_size(spark, tables_dir, table="rooms") -> DataFrame:
    """Median rent per (neighborhood, size) over the whole table."""
    return (
        non_null(enriched(spark, tables_dir, table), "neighborhood")
        .groupBy("neighborhood", "size")
        .agg(F.count(F.lit(1)).alias("posts"), exact_median(F.col("post_price")).alias("median_price"))
    )


def below_median_posts(spark, tables_dir, table="rooms") -> DataFrame:
    """Posts priced strictly below their neighborhood's all-time median.

    The medians (one row per neighborhood) join back to the rows with hot
    neighborhoods split across tasks (``join_key_stats``).
    """
    rows = non_null(read_listings(spark, tables_dir, table), "neighborhood").select(
        "id", "neighborhood", "post_price"
    )
    medians = rows.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("_rows"), exact_median(F.col("post_price")).alias("median_price")
    )
    return (
        join_key_stats(rows, medians, "neighborhood", "_rows", ["id"])
        .where(F.col("post_price") < F.col("median_price"))
        .withColumn(
            "share",
            F.when(F.col("median_price") != 0, F.col("post_price") / F.col("median_price")).cast("double"),
        )
        .select("id", "neighborhood", "post_price", "median_price", "share")
    )


def common_neighborhood_daily_medians(
    spark, tables_dir, price_low=None, price_high=None, sizes=None, table="rooms", min_posts=COMMON_MIN_POSTS
) -> DataFrame:
    """Daily median rent of every common neighborhood within a price and size selection.

    Commonness is measured on the whole table; the selected rows keep only
    common neighborhoods through a semi join against that (small) set.
    """
    base = enriched(spark, tables_dir, table)
    common = _common(base, min_posts).select("neighborhood")
    rows = apply_selection(base, _sel(None, price_low, price_high, sizes), neighborhoods=False)
    return (
        non_null(rows, "post_date", "neighborhood")
        .join(common, "neighborhood", "left_semi")
        .groupBy("neighborhood", "post_date")
        .agg(F.count(F.lit(1)).alias("posts"), exact_median(F.col("post_price")).alias("median_price"))
    )


# The same charts over whole apartments.


def apartment_daily_post_series(spark, tables_dir, neighborhoods=None, price_low=None, price_high=None, sizes=None):
    """Daily whole-apartment post counts per selected neighborhood."""
    return daily_post_series(spark, tables_dir, neighborhoods, price_low, price_high, sizes, table="apartments")


def apartment_daily_median_series(spark, tables_dir, neighborhoods=None, price_low=None, price_high=None, sizes=None):
    """Daily median whole-apartment rent per selected neighborhood."""
    return daily_median_series(spark, tables_dir, neighborhoods, price_low, price_high, sizes, table="apartments")


def apartment_rent_distribution(spark, tables_dir, neighborhoods=None, price_low=None, price_high=None, sizes=None):
    """Histogram of whole-apartment rents per selected neighborhood."""
    return rent_distribution(spark, tables_dir, neighborhoods, price_low, price_high, sizes, table="apartments")


def apartment_recent_posts(spark, tables_dir, neighborhoods=None, price_low=None, price_high=None, sizes=None):
    """Every matching whole-apartment listing, newest first."""
    return recent_posts(spark, tables_dir, neighborhoods, price_low, price_high, sizes, table="apartments")


def apartment_common_median_rent(spark, tables_dir, sizes=None):
    """Median whole-apartment rent of every neighborhood with >= 30 apartment posts."""
    return common_median_rent(spark, tables_dir, sizes, table="apartments")


def apartment_all_time_prices(spark, tables_dir) -> DataFrame:
    """Posts and rounded all-time median and mean rent per neighborhood, apartments."""
    return neighborhood_prices(read_listings(spark, tables_dir, "apartments")).select(
        "neighborhood", "posts", "median_price", "mean_price"
    )


class Dashboard:
    """Every chart answered from one shared enriched snapshot of a table.

    ``Dashboard.cached`` keeps the enriched rows persisted (memory, spilling
    to disk). ``Dashboard.written`` writes them once as Parquet,
    range-partitioned and sorted by (neighborhood, post_date, id): each file
    then covers a narrow band of neighborhoods, so the ``neighborhood IN``
    filter every selected chart carries skips most files and row groups. The
    secondary keys let the range sampler split a neighborhood holding a large
    share of the rows across several files. ``refresh`` swaps in a new
    snapshot after the table changes and releases the old one.
    """

    def __init__(self, spark: SparkSession, rows: DataFrame, owned_cache: bool):
        self.spark = spark
        self.rows = rows
        self._owned_cache = owned_cache

    @classmethod
    def cached(cls, spark: SparkSession, tables_dir: str, table: str = "rooms") -> "Dashboard":
        return cls(spark, load_enriched_rooms(spark, tables_dir, table), True)

    @classmethod
    def written(cls, spark: SparkSession, tables_dir: str, snapshot_dir: str, table: str = "rooms",
                files: int | None = None) -> "Dashboard":
        rows = enriched(spark, tables_dir, table)
        n = files or spark.sparkContext.defaultParallelism
        (
            rows.repartitionByRange(n, "neighborhood", "post_date", "id")
            .sortWithinPartitions("neighborhood", "post_date", "id")
            .write.mode("errorifexists")
            .parquet(snapshot_dir)
        )
        return cls(spark, spark.read.parquet(snapshot_dir), False)

    def refresh(self, tables_dir: str, table: str = "rooms", snapshot_dir: str | None = None) -> "Dashboard":
        """A dashboard over the table's current rows; this one's cache is released."""
        if self._owned_cache:
            self.rows.unpersist()
        if snapshot_dir:
            return Dashboard.written(self.spark, tables_dir, snapshot_dir, table)
        return Dashboard.cached(self.spark, tables_dir, table)

    def _selected(self, neighborhoods, price_low, price_high, sizes, by_price=True, by_size=True) -> DataFrame:
        sel = _sel(neighborhoods, price_low, price_high, sizes)
        return apply_selection(self.rows, sel, price=by_price, sizes=by_size)

    def daily_post_series(self, neighborhoods=None, price_low=None, price_high=None, sizes=None) -> DataFrame:
        rows = self._selected(neighborhoods, price_low, price_high, sizes)
        return with_series_columns(_posts_per_date(rows)).select(
            "neighborhood", "post_date", "posts", "post_date_delta", "format_date"
        )

    def daily_median_series(self, neighborhoods=None, price_low=None, price_high=None, sizes=None) -> DataFrame:
        rows = self._selected(neighborhoods, price_low, price_high, sizes)
        return with_series_columns(_median_per_date(rows)).select(
            "neighborhood", "post_date", "median_price", "post_date_delta", "format_date"
        )

    def selected_rent(self, stat: str = "median", neighborhoods=None) -> DataFrame:
        rows = self._selected(neighborhoods, None, None, None, by_price=False, by_size=False)
        value = exact_median(F.col("post_price")) if stat == "median" else F.avg("post_price")
        agg = rows.groupBy("neighborhood").agg(whole_dollars(value).alias("post_price"))
        return bounded_rank(agg, [F.col("post_price").asc(), F.col("neighborhood").asc()])

    def common_rent(self, stat: str = "median", sizes=None, min_posts: int = COMMON_MIN_POSTS) -> DataFrame:
        sel = _sel(None, None, None, sizes)
        agg = common_price_stat(self.rows, in_sizes(F.col("size"), sel.sizes), stat, min_posts)
        return global_rank(agg, [F.col("post_price").asc(), F.col("neighborhood").asc()])

    def rent_distribution(self, neighborhoods=None, price_low=None, price_high=None, sizes=None,
                          width: int = DEFAULT_BIN_WIDTH) -> DataFrame:
        return price_histogram(self._selected(neighborhoods, price_low, price_high, sizes), width)

    def recent_posts(self, neighborhoods=None, price_low=None, price_high=None, sizes=None) -> DataFrame:
        rows = self._selected(neighborhoods, price_low, price_high, sizes)
        return global_rank(rows.select(*RECENT_POST_COLUMNS), [F.col("post_datetime").desc(), F.col("id").asc()])
