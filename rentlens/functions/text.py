"""Text cleaning for page fields and names."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts, as a Java regex class: ASCII
# controls \t \n \v \f \r, the separators \x1c-\x1f, \x85 and every Unicode
# space separator (\p{Z}: space, no-break space, en/em spaces, ...).
UNICODE_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"


# The named references that pages mostly use; the others are looked up in the standard table.
COMMON_REFERENCES = {"amp": "&", "quot": '"', "lt": "<", "gt": ">", "apos": "'", "nbsp": "\u00a0"}

# Names that browsers also know without the semicolon, the longest first.
_OPEN_NAMES = "|".join(sorted((name for name in html5 if not name.endswith(";")), key=lambda name: (-len(name), name)))
_REFERENCE = "&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)"
# In an attribute, such as a link with several parameters, "&copy=2" is no reference.
_ATTRIBUTE_REFERENCE = "&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*(?:;|(?![=A-Za-z0-9])))"
# Numbers that pages use for characters of the Windows code page.
_WINDOWS = {code: bytes([code]).decode("cp1252", "ignore") for code in range(0x80, 0xA0)}


def _code_point_text(ref: Column) -> Column:
    """The character of one numeric reference such as "&#39;" or "&#x263A;".

    Code points that name no character (0, surrogates, above U+10FFFF)
    become U+FFFD, as HTML parsers do.
    """
    windows = F.create_map(*(F.lit(x) for code, char in _WINDOWS.items() if char for x in (code, char)))
    is_hex = ref.startswith("&#x") | ref.startswith("&#X")
    digits = F.regexp_extract(ref, r"^&#[xX]?([0-9a-fA-F]+);?$", 1)
    short = F.regexp_replace(digits, "^0+(?=.)", "")
    cp = F.when(F.length(short) > 8, F.lit(0)).otherwise(F.when(is_hex, F.conv(short, 16, 10)).otherwise(short).cast("long"))
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
    return F.when(valid, F.coalesce(F.try_element_at(windows, cp.cast("int")), char)).otherwise(F.lit("\ufffd"))


def _reference_text(ref: Column, in_attribute: bool) -> Column:
    """What one reference stands for; an unknown name stays as written.

    In a text, a name without semicolon may go over into the next word.
    """
    name = F.substring(ref, 2, 64)
    open_name = F.regexp_extract(ref, f"^&({_OPEN_NAMES})", 1)  # "&ampx;" is "&amp" and "x;"
    found = F.when(ref.startswith("&#"), _code_point_text(ref))
    for common, char in COMMON_REFERENCES.items():
        found = found.when(ref == f"&{common};", F.lit(char))
    every = F.from_json(F.lit(json.dumps(html5)), "map<string,string>")
    prefix = F.concat(F.try_element_at(every, open_name), F.regexp_replace(ref, f"^&(?:{_OPEN_NAMES})", ""))
    known = F.try_element_at(every, name)
    return found.otherwise(F.coalesce(known, ref) if in_attribute else F.coalesce(known, prefix, ref))


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode HTML character references, numeric and named, each once.

    As in browsers, the semicolon may be missing behind numbers and some names.

    The text between references, and the references, are put together again
    with each reference replaced. Built from deterministic Spark functions
    only; text without a reference is returned untouched.
    """
    reference = _ATTRIBUTE_REFERENCE if in_attribute else _REFERENCE
    pieces = F.split(text, reference, -1)
    refs = F.transform(F.regexp_extract_all(text, F.lit("(" + reference + ")"), F.lit(1)), lambda ref: _reference_text(ref, in_attribute))
    joined = F.array_join(F.zip_with(pieces, refs, lambda p, r: F.concat(p, F.coalesce(r, F.lit("")))), "")
    return F.when(text.contains("&"), joined).otherwise(text)


def strip_parentheses(text: Column) -> Column:
    """Delete every "(" and ")"."""
    return F.translate(text, "()", "")


def trim_leading_space(text: Column) -> Column:
    """Remove leading Unicode white space only (trailing space is kept)."""
    return F.regexp_replace(text, f"^{UNICODE_SPACE_CLASS}+", "")


def trim_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(
        text, f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", ""
    )


def lower_text(text: Column) -> Column:
    """Unicode lower case; null stays null."""
    return F.lower(text)


def price_digits(price_text: Column) -> Column:
    """The price text trimmed and with every "$" removed."""
    return F.regexp_replace(trim_space(price_text), r"\$", "")


def parse_price(price_text: Column, allow_thousands: bool = False) -> Column:
    """Whole-dollar price, or null when the text is not an integer.

    After trimming and removing "$", only an optional sign and ASCII digits
    are accepted: "$1,150", "$1150.00" and "" give null. With
    ``allow_thousands``, digits grouped by commas in threes ("1,150") are
    read too, for pages that print rents that way.
    """
    digits = price_digits(price_text)
    if allow_thousands:
        grouped = digits.rlike(r"^[+-]?[0-9]{1,3}(,[0-9]{3})+$")
        digits = F.when(grouped, F.regexp_replace(digits, ",", "")).otherwise(digits)
    return F.when(digits.rlike(r"^[+-]?[0-9]+$"), digits.try_cast("long"))


def parse_written_price(price_text: Column) -> Column:
    """Whole dollars of a price as people write it, or null.

    Reads what ``parse_price`` refuses: commas before each group of three digits
    ("$1,150"), cents, which are dropped ("$1150.00"), and a "$" apart from the number.
    """
    text = trim_space(F.translate(price_text, "$", ""))
    written = text.rlike(r"^(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.[0-9]{2})?$")
    return F.when(written, F.translate(F.substring_index(text, ".", 1), ",", "").try_cast("long"))


def fold_name(name: Column) -> Column:
    """Lower-cased name with every white-space run collapsed to one space, trimmed."""
    return trim_space(F.regexp_replace(F.lower(name), f"{UNICODE_SPACE_CLASS}+", " "))
