"""Column expressions: every function here takes and returns Columns and runs
inside the JVM (no Python evaluation), so it stays in whole-stage codegen."""

from rentlens.functions.dates import (
    days_since,
    format_iso_date,
    listing_id,
    parse_post_datetime,
    post_date,
)
from rentlens.functions.sizes import SIZE_RULES, classify_size
from rentlens.functions.text import (
    decode_entities,
    fold_name,
    lower_text,
    parse_price,
    parse_written_price,
    price_digits,
    strip_parentheses,
    trim_leading_space,
    trim_space,
)

__all__ = [
    "SIZE_RULES",
    "classify_size",
    "days_since",
    "decode_entities",
    "fold_name",
    "format_iso_date",
    "listing_id",
    "lower_text",
    "parse_post_datetime",
    "parse_price",
    "parse_written_price",
    "post_date",
    "price_digits",
    "strip_parentheses",
    "trim_leading_space",
    "trim_space",
]
