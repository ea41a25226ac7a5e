"""Dashboard enrichment of stored listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions import classify_size, lower_text, post_date


def enrich_listings(listings: DataFrame) -> DataFrame:
    """Add ``post_date`` and ``size`` and lower-case the title.

    One projection: the size rules read the lower-cased title, every other
    column passes through unchanged.
    """
    lowered = lower_text(F.col("post_title_text"))
    return listings.withColumns(
        {
            "post_title_text": lowered,
            "post_date": post_date(F.col("post_datetime")),
            "size": classify_size(lowered),
        }
    )
