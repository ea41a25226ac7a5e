"""Rents compared like with like: what neighborhood and size lead one to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import extract as X
from rentlens.operators.effects import effect_table, fit_effects
from rentlens.operators.enrich import enrich_listings
from rentlens.operators.merge import new_listings
from rentlens.operators.stats import exact_median
from rentlens.schema import MIN_PRICE
from rentlens.sources.tables import read_listings, read_result_pages

#: The price range of the dashboard's slider; rents outside it are mostly placeholders.
LOWEST, HIGHEST = 800, 4000


def _comparable(rooms: DataFrame, lowest: int, highest: int) -> DataFrame:
    """Enriched rows with a neighborhood and a price in range."""
    return enrich_listings(rooms).where(F.col("neighborhood").isNotNull() & F.col("post_price").between(lowest, highest))


def rate_rooms(new: DataFrame, stored: DataFrame, lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Each of the ``new`` rooms with the rent that the ``stored`` ones lead one to expect, and its share of that.

    The logarithm of the rent is explained by neighborhood and size, by least
    squares over all stored rows in the price range. A room whose neighborhood
    or size none of them has gets no expected price.
    """
    effects, places = fit_effects(_comparable(stored, lowest, highest), F.log("post_price"), "neighborhood", ["size"])
    sizes = effect_table(stored, effects).select(F.col("level").alias("size"), F.col("effect").alias("_size"))
    rated = (
        enrich_listings(new)
        .join(places.withColumnRenamed("effect", "_place"), "neighborhood", "left")
        .join(F.broadcast(sizes), "size", "left")  # one row per size label
        .withColumn("expected_price", F.exp(F.col("_place") + F.col("_size")))
    )
    return rated.select("id", "neighborhood", "size", "post_price", "expected_price", (F.col("post_price") / F.col("expected_price")).alias("share"))


def rate_new_rooms(spark: SparkSession, tables_dir: str, min_price: int = MIN_PRICE) -> DataFrame:
    """Good deals among rooms on the saved pages that are not stored yet: those with a share well below 1."""
    stored = read_listings(spark, tables_dir, "rooms")
    posts = X.classified_posts(read_result_pages(spark, tables_dir).where(F.col("category") == "rooms"), min_price)
    keys = stored.select(F.lit("rooms").alias("category"), "post_link")
    return rate_rooms(new_listings(posts, keys, X.is_accepted()), stored)


def rent_index(rooms: DataFrame, lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Posts, median rent and rent index (first month: 100) per month of posting.

    The index compares months at the same neighborhoods and sizes, by least
    squares on the logarithm of the rent, so it doesn't move with what happens
    to be posted.
    """
    month = F.trunc(F.col("post_date"), "month")
    rows = _comparable(rooms, lowest, highest).withColumn("month", month).where(F.col("month").isNotNull())
    effects, _ = fit_effects(rows, F.log("post_price"), "neighborhood", ["month", "size"])
    months = {level: effect for (factor, level), effect in effects.items() if factor == "month"}
    first = months[min(months)] if months else 0.0
    index = effect_table(rooms, {("month", level): effect - first for level, effect in months.items()})
    monthly = rows.groupBy("month").agg(F.count(F.lit(1)).alias("posts"), exact_median(F.col("post_price")).alias("median_price"))
    return monthly.join(F.broadcast(index), F.col("month").cast("string") == F.col("level")).select(
        "month", "posts", "median_price", (100 * F.exp("effect")).alias("rent_index")
    )


def monthly_rent_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How room rents moved from month to month when neighborhood and size stay the same."""
    return rent_index(read_listings(spark, tables_dir, "rooms"))
