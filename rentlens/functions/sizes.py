"""Apartment size inferred from a listing title."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size rules, tried in this order on the lower-cased title; the first label
# whose list holds a substring of the title wins, otherwise "other". The
# substrings are plain text with no word boundaries, so "$1195 b" reads as
# five bedroom and "2-bedroom" matches nothing.
SIZE_RULES = [
    ("studio", ["studio"]),
    ("five bedroom", ["5br", "5bd", "5 br", "5 bd", "5 bed", "five bedroom"]),
    ("four bedroom", ["4br", "4bd", "4 br", "4 bd", "4 bed", "four bedroom"]),
    ("three bedroom", ["3br", "3bd", "3 br", "3 bd", "3 bed", "three bedroom"]),
    ("two bedroom", ["2br", "2bd", "2 br", "2 bd", "2 bed", "two bedroom"]),
    ("one bedroom", ["1br", "1bd", "1 br", "1 bd", "1 bed", "one bedroom"]),
]
OTHER_SIZE = "other"


def _any_substring(pattern_parts: list[str]) -> str:
    return "|".join(re.escape(p) for p in pattern_parts)


def classify_size(lower_title: Column) -> Column:
    """Size label of an already lower-cased title; a null title is "other".

    One CASE WHEN chain of regex tests, evaluated in generated code.
    """
    expr = None
    for label, parts in SIZE_RULES:
        test = F.coalesce(lower_title.rlike(_any_substring(parts)), F.lit(False))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(OTHER_SIZE))
