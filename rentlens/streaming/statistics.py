"""All dashboard statistics kept current while pages stream in.

A median can't be updated from the old median and new rows, but it can from how
many posts there are at each price. These counts are kept beside the result tables
and only ever added to, so a micro-batch reads its own rows and the counts of the
groups that they fall into, never the stored listings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.enrich import enrich_listings
from rentlens.operators.rank import global_rank
from rentlens.operators.stats import non_null, whole_dollars
from rentlens.schema import COMMON_MIN_POSTS
from rentlens.sources.store import ListingStore
from rentlens.sources.versions import VersionedTable
from rentlens.streaming.ingest import BatchHook, batch_label

WHOLE = "whole-"
DAY = ["post_date", "neighborhood"]


class PriceCounts:
    """Posts per group and price, as a versioned table of additions.

    Each micro-batch adds one version with its own rows' counts. After
    ``fold_after`` of them, one version with the label ``whole-...`` sums up all
    before it, so readers never open more than that many.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, fold_after: int = 24):
        self.spark = spark
        self.schema = f"{schema}, post_price long, posts long"
        self.columns = [c.split()[0] for c in self.schema.split(", ")]
        self.by_month = ["month"] if "post_date" in self.columns else []
        self.table = VersionedTable(spark, path)
        self.fold_after = fold_after

    def _write(self, counts: DataFrame, label: str) -> None:
        if self.by_month:
            counts = counts.withColumn("month", F.trunc("post_date", "month"))
        self.table.write(counts, label, *self.by_month)

    def _count(self, rows: DataFrame) -> DataFrame:
        groups = self.columns[:-1]
        return non_null(rows, *groups).groupBy(*groups).agg(F.count(F.lit(1)).alias("posts"))

    def started(self) -> bool:
        return self.table.latest_path() is not None

    def start(self, rows: DataFrame, label: str) -> None:
        """Counts all ``rows`` there are."""
        self._write(self._count(rows), WHOLE + label)

    def add(self, rows: DataFrame, label: str) -> None:
        """Adds the counts of a micro-batch's rows, once however often it is replayed."""
        if self.table.version_path(WHOLE + label):
            return
        self._write(self._count(rows), label)
        if len(self.table.since(WHOLE)) > self.fold_after:
            every = self.read().groupBy(*self.columns[:-1]).agg(F.sum("posts").alias("posts"))
            self._write(every, WHOLE + label)

    def read(self, touched: DataFrame | None = None) -> DataFrame:
        """All additions; with ``touched``, only those to its groups, from the months that it holds."""
        schema = self.schema + (", month date" if self.by_month else "")
        # Spark reads partitioned folders one at a time.
        counts = reduce(DataFrame.union, (self.spark.read.schema(schema).parquet(path) for path in self.table.since(WHOLE)))
        if touched is not None:
            if self.by_month:  # bounded by the calendar
                months = [r[0] for r in touched.select(F.trunc("post_date", "month")).distinct().collect()]
                counts = counts.where(F.col("month").isin(months))
            counts = counts.join(touched, touched.columns, "left_semi")
        return counts.select(*self.columns)


def _median(value="post_price"):
    return F.percentile(F.col(value), F.lit(0.5), F.col("posts")).cast("double")


def _daily(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*DAY).agg(_median().alias("median_price"), F.sum("posts").alias("posts"))


def _summary(counts: DataFrame, min_posts: int) -> DataFrame:
    mean = F.sum(F.col("post_price") * F.col("posts")) / F.sum("posts")
    found = counts.groupBy("neighborhood").agg(
        whole_dollars(_median()).alias("median_price"), whole_dollars(mean).alias("mean_price"), F.sum("posts").alias("posts")
    )
    return found.withColumn("common", F.col("posts") >= min_posts)


def _replace(table: VersionedTable, changed: DataFrame, touched: DataFrame | None, label: str) -> None:
    """Adds a version with the ``changed`` groups in place of the ``touched`` ones."""
    if touched is not None and not table.version_path(label):
        kept = table.read_latest().join(touched, touched.columns, "left_anti")
        changed = kept.select(*changed.columns).unionByName(changed)
    table.write(changed, label)


def statistics_refresher(stats_root: str, min_posts: int = COMMON_MIN_POSTS, fold_after: int = 24) -> BatchHook:
    """After each micro-batch, bring all result tables below ``stats_root`` up to
    date with the stored rooms rows (read them with ``read_statistics`` or
    ``read_all_statistics``).

    The first micro-batch counts the whole rooms table; later ones add their own
    rows and recompute the groups that these fall into. Rows that something else
    than the stream appends to the store later on are not seen; give the
    stream a new ``stats_root`` after that.
    """

    def refresh(spark: SparkSession, store: ListingStore, staged: DataFrame, batch_id: int) -> None:
        label = batch_label(spark, batch_id)
        table = lambda name: VersionedTable(spark, f"{stats_root}/{name}")
        days = PriceCounts(spark, f"{stats_root}/_price_counts/days", "post_date date, neighborhood string", fold_after)
        places = PriceCounts(spark, f"{stats_root}/_price_counts/places", "neighborhood string", fold_after)
        new_days = new_places = None
        # The table written last tells whether a first micro-batch got to its end.
        if table("neighborhood_counts").latest_path():
            rows = enrich_listings(staged.where(F.col("category") == "rooms"))
            if rows.isEmpty():
                return
            days.add(rows, label)
            places.add(rows, label)
            new_days = non_null(rows, *DAY).select(*DAY).distinct()
            new_places = non_null(rows, "neighborhood").select("neighborhood").distinct()
        else:
            rows = enrich_listings(store.read("rooms"))
            days.start(rows, label)
            places.start(rows, label)

        daily = _daily(days.read(new_days)).checkpoint()
        _replace(table("posts_per_date"), daily.select(*DAY, "posts"), new_days, label)
        _replace(table("median_price_per_date"), daily.select(*DAY, "median_price"), new_days, label)
        _replace(table("neighborhood_summary"), _summary(places.read(new_places), min_posts), new_places, label)
        summary = table("neighborhood_summary").read_latest()
        counts = summary.select("neighborhood", "posts")
        table("all_time_neighborhood_prices").write(summary.select("neighborhood", "median_price", "mean_price"), label)
        table("common_neighborhoods").write(counts.where(F.col("posts") >= min_posts), label)
        ranked = global_rank(counts, [F.col("posts").desc(), F.col("neighborhood").asc()])
        table("neighborhood_counts").write(ranked, label)

    return refresh
