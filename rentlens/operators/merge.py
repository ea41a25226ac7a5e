"""Insert-only merge of incoming listings into stored tables.

The first sighting of a link wins, per category: a link already stored in a
category's table is never added again or updated, even at a new price or on
a new day; a link may be stored in both categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["category", "post_link"]
ARRIVAL_ORDER = ["scrape_date", "page_id", "pos"]


def first_sightings(incoming: DataFrame, valid: Column | None = None) -> DataFrame:
    """The earliest row of each (category, post_link) by (scrape_date, page_id, pos).

    A batch spanning many scrape dates sees one link under several ids (the
    id carries the date), so deduplicating on id would keep one row per day;
    this keeps one per link. ``row_number() == 1`` is planned as a group
    limit applied before the shuffle too, so a link repeated on a huge number
    of pages sends at most one row per input partition.

    With ``valid``, only rows where it holds count: they sort ahead of the
    others and the rest are dropped after the window. Filtering after the
    window keeps the (expensive) validity test from being pushed below and
    evaluated twice.
    """
    order = ([F.when(valid, F.lit(0)).otherwise(F.lit(1))] if valid is not None else []) + [
        F.col(c) for c in ARRIVAL_ORDER
    ]
    w = Window.partitionBy(*KEY).orderBy(*order)
    firsts = incoming.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return firsts.where(valid) if valid is not None else firsts


def stored_links_among(stored_keys: DataFrame, incoming: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Stored keys, by default (category, post_link), that also arrive now.

    A semi join whose build side is the incoming batch: adaptive execution
    broadcasts it when its measured size is small (a daily batch), so the
    stored table is only scanned (two columns), not shuffled; a large batch
    falls back to a sort-merge join.
    """
    # distinct after the semi join collapses a link's stored copies map-side.
    return stored_keys.select(*keys).join(incoming.select(*keys), keys, "left_semi").distinct()


def unseen(incoming: DataFrame, stored_keys: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Incoming rows whose key is not stored, by default the link in its category's table."""
    return incoming.join(stored_links_among(stored_keys, incoming, keys), keys, "left_anti")


def new_listings(
    incoming: DataFrame, stored_keys: DataFrame, valid: Column | None = None, materialize: bool = True
) -> DataFrame:
    """Rows to insert: the first (valid) sighting of every link not yet stored.

    Picking one row per link first and testing stored links second gives
    the same rows as the other order, and lets the stored-key lookup use the
    smaller, one-row-per-link set. The first sightings feed both sides of
    that lookup, so by default they are checkpointed to the shared
    checkpoint folder once (which also cuts their lineage) instead of being
    extracted twice.
    """
    firsts = first_sightings(incoming, valid)
    if materialize:
        firsts = firsts.checkpoint(eager=True)
    return unseen(firsts, stored_keys)
