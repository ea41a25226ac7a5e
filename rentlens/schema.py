"""Declared schemas and the domain constants shared by every job."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Stored listing tables (rooms, apartments): one row per stored post sighting.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("post_datetime", T.TimestampNTZType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("post_title_text", T.StringType()),
        T.StructField("post_price", T.LongType()),
        T.StructField("post_link", T.StringType()),
        T.StructField("scrape_date", T.DateType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.LongType()),
    ]
)
LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]

# Saved search-result pages, one row per fetch.
RESULT_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("scrape_date", T.DateType()),
        T.StructField("html", T.StringType()),
    ]
)

# The searches one collection run performs.
SEARCH_SET_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("search_url", T.StringType()),
        T.StructField("min_price", T.LongType()),
    ]
)

# Logged dashboard selections.
VIEW_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("neighborhoods", T.ArrayType(T.StringType())),
        T.StructField("price_low", T.LongType()),
        T.StructField("price_high", T.LongType()),
        T.StructField("sizes", T.ArrayType(T.StringType())),
    ]
)

# Columns of a parsed, keyed listing as produced from result pages.
PARSED_COLUMNS = [
    "category",
    "region",
    "scrape_date",
    "page_id",
    "pos",
    "post_datetime",
    "neighborhood",
    "post_title_text",
    "post_price",
    "post_link",
    "id",
]

# Raw field texts of one post before any cleaning.
RAW_POST_COLUMNS = [
    "page_id",
    "pos",
    "category",
    "region",
    "scrape_date",
    "datetime_text",
    "hood_text",
    "title_text",
    "price_text",
    "post_link",
]

# Columns added to a listing for the dashboard.
ENRICHED_COLUMNS = LISTING_COLUMNS + ["post_date", "size"]

CATEGORIES = ("rooms", "apartments")

# Size labels in the order the size selector lists them.
SIZE_LABELS = [
    "studio",
    "one bedroom",
    "two bedroom",
    "three bedroom",
    "four bedroom",
    "five bedroom",
    "other",
]

# Default dashboard selection.
DEFAULT_NEIGHBORHOODS = ["Kestrel Heights", "Alder Park", "Alder Flats"]
DEFAULT_PRICE_LOW = 1000
DEFAULT_PRICE_HIGH = 2000

# The search floor: the listing site only returns posts at or above it.
MIN_PRICE = 800

# A neighborhood is "common" once it has this many stored posts.
COMMON_MIN_POSTS = 30

# Day zero of the daily series (collection started on this day).
SERIES_START = _dt.date(2020, 4, 8)

# Histogram bin width in dollars (the price slider's step).
DEFAULT_BIN_WIDTH = 50
