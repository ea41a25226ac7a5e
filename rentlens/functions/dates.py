"""Date and time expressions. Post times carry no zone, so every expression
here works on TIMESTAMP_NTZ and gives the same answer in any session zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlens.schema import SERIES_START

_DATETIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})$"


def parse_post_datetime(text: Column) -> Column:
    """Parse "yyyy-MM-dd HH:mm" into TIMESTAMP_NTZ; anything else is null.

    Builds the timestamp from its parts, so no session time zone (and no
    daylight-saving gap) can shift it, and invalid dates such as 30 February
    give null instead of failing the job.
    """
    ok = F.coalesce(text.rlike(_DATETIME_TEXT), F.lit(False))

    def part(i: int) -> Column:
        return F.regexp_extract(text, _DATETIME_TEXT, i).cast("int")

    return F.when(
        ok,
        F.call_function(
            "try_make_timestamp_ntz", part(1), part(2), part(3), part(4), part(5), F.lit(0)
        ),
    )


def post_date(post_datetime: Column) -> Column:
    """Calendar date of a zone-free post time."""
    return F.to_date(post_datetime)


def days_since(day: Column, start: _dt.date = SERIES_START) -> Column:
    """Whole days from ``start`` to ``day``; negative before it."""
    return F.datediff(day, F.lit(start)).cast("long")


def format_iso_date(day: Column) -> Column:
    """Date as yyyy-MM-dd text."""
    return F.date_format(day, "yyyy-MM-dd")


def listing_id(post_link: Column, scrape_date: Column) -> Column:
    """Stored listing key: link, "_", collection date as yyyy_MM_dd."""
    return F.concat(post_link, F.lit("_"), F.date_format(scrape_date, "yyyy_MM_dd"))
