"""Posts that were rejected for the way their price is written, stored after all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import parse_written_price
from rentlens.operators.extract import with_listing_columns
from rentlens.operators.merge import new_listings
from rentlens.schema import MIN_PRICE, PARSED_COLUMNS
from rentlens.sources.store import ListingStore


def recoverable_posts(rejected: DataFrame, min_price: int = MIN_PRICE) -> DataFrame:
    """Listings from the ``rejected`` posts whose only fault is a price such as "$1,150" or "$1150.00".

    Posts with such a price below ``min_price`` stay out, and so do those without a link.
    """
    posts = rejected.where((F.col("reason") == "bad_price") & F.col("post_link").isNotNull())
    listed = with_listing_columns(posts, parse_written_price(F.col("price_text")))
    return listed.where(F.col("post_price") >= min_price).select(*PARSED_COLUMNS)


def recover_rejected_prices(spark: SparkSession, quarantine_dir: str, store_root: str, min_price: int = MIN_PRICE) -> DataFrame:
    """Add the recoverable posts of a quarantine table to the listing store; return the rows added.

    As in every merge, the first sighting of a link counts and links already
    stored are left alone, so a second run adds nothing. Run it after the pages
    themselves were merged: a listing also seen with a plain price keeps that one.
    """
    store = ListingStore(spark, store_root)
    posts = recoverable_posts(spark.read.parquet(quarantine_dir), min_price)
    added, _ = store.append(new_listings(posts, store.keys()).select(*PARSED_COLUMNS), "recovered")
    return added.select(*PARSED_COLUMNS)
