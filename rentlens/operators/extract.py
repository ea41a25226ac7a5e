"""Posts and their fields from saved search-result pages.

Everything runs as JVM regular expressions inside the scan stage; pages are
never shuffled by key. A page is cleaned of comments and script/style text, split
into its ``li`` elements whose class has the token ``result-row`` (in
document order), and each post's fields are taken from the first matching
element inside it:

=============  =========================================================
field          element and value
=============  =========================================================
datetime_text  ``datetime`` attribute of a ``time`` with class token
               ``result-date``
hood_text      inner text of a ``span`` with class token ``result-hood``
title_text     inner text of an ``a`` whose class is exactly
post_link      ``result-title hdrlnk``, and its ``href``
price_text     inner text of the first ``a`` of any class
=============  =========================================================

Inner text joins descendant text, decodes character references and is not
trimmed. A missing element gives null, an empty one "".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions import (
    decode_entities,
    listing_id,
    parse_post_datetime,
    parse_price,
    strip_parentheses,
    trim_leading_space,
)
from rentlens.operators.nesting import inner_markup, list_items, nested_twice
from rentlens.schema import MIN_PRICE, PARSED_COLUMNS, RAW_POST_COLUMNS

# Reasons a post is not stored, in the order they are tested.
REJECT_REASONS = [
    "last_row",
    "no_neighborhood",
    "no_time",
    "no_title",
    "bad_time",
    "bad_price",
    "below_floor",
]

# Comments, scripts and styles go in one pass, so that a marker of one inside
# another means nothing. Repetitions are possessive or of single characters:
# the engine then needs no stack for them, however long the markup.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\z)"
_ATTRIBUTES = "(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"


def _element(name: str) -> str:
    """A whole element without another of its name inside."""
    return rf"<{name}\b[^<]*+(?:<(?!/?{name}\b)[^<]*+)*+</{name}\s*>"


def _text_until(stop: str, inner: str) -> str:
    """Text up to, not including, the first tag matching ``stop`` (a lookahead
    body placed after "<"); elements named ``inner`` are passed over whole."""
    return r"[^<]*+(?:(?:" + _element(inner) + r"|<(?!" + stop + r"))[^<]*+)*+"


def _class(value: str) -> str:
    """Lookahead body: the tag's class attribute is ``value``, in this case of letters."""
    other = "(?:\\s+(?!class[\\s=])[^\\s=>\"']++(?:\\s*=\\s*(?:\"[^\"]*+\"|'[^']*+'|[^\\s>\"']++))?+)*+"
    return other + "\\s+class\\s*=\\s*(?-i:" + value + ")"


def _class_token(token: str) -> str:
    """Lookahead body: the tag has a class attribute holding ``token``."""
    return _class('"(?:[^"]*\\s)?{t}(?:\\s[^"]*)?"|\'(?:[^\']*\\s)?{t}(?:\\s[^\']*)?\'|{t}(?=[\\s/>])'.format(t=token))


def _class_exact(value: str) -> str:
    """Lookahead body: the tag's class attribute is exactly ``value``."""
    return _class("\"" + value + "\"|'" + value + "'") + "(?=[\\s/>])"


# One post: the body of an li with class token result-row, up to its end tag
# (or the next li / end of list when the end tag is missing).
POST_TAG = r"<li\b(?=" + _class_token("result-row") + ")" + _ATTRIBUTES + ">"
POST_PATTERN = (
    "(?is)" + POST_TAG + "("
    + _text_until(r"/li\s*>|li\b|/ul\s*>|/ol\s*>", "[uo]l") + ")"
)
# Each field pattern captures from just before the element's first
# significant character, so group 1 is "" exactly when the element is
# missing; one scan of the post gives both presence and value.
TIME_TAG = r"(?is)<time\b(?=" + _class_token("result-date") + ")(" + _ATTRIBUTES + ">)"
HOOD_TAG = r"(?is)<span\b(?=" + _class_token("result-hood") + ")" + _ATTRIBUTES
HOOD_SPAN = HOOD_TAG + "(>" + _text_until(r"/span\s*>", "span") + r")</span\s*>"
TITLE_ANCHOR = r"(?is)<a\b(?=" + _class_exact("result-title hdrlnk") + ")(" + _ATTRIBUTES + ">" + _text_until(r"/a\s*>", "a") + r")</a\s*>"
FIRST_ANCHOR = r"(?is)<a\b" + _ATTRIBUTES + "(>" + _text_until(r"/a\s*>", "a") + r")</a\s*>"


def clean_html(html: Column) -> Column:
    """Page markup without comments and script or style text.

    Pages without an opening marker are left as they are.
    """
    return F.when(html.rlike("(?i)<(?:!--|script|style)"), F.regexp_replace(html, _HIDDEN, "")).otherwise(html)


def _bodies(page: Column) -> Column:
    """Array of the post bodies of a clean page, in document order."""
    by_pattern = F.regexp_extract_all(page, F.lit(POST_PATTERN), F.lit(1))
    return F.when(nested_twice(page, "[uo]l"), list_items(page, "(?is)^" + POST_TAG)).otherwise(by_pattern)


def post_bodies(html: Column) -> Column:
    """Array of the page's post bodies, in document order."""
    # As an array's only element, the page is cleaned once for all that read it.
    return F.get(F.transform(F.array(clean_html(html)), _bodies), F.lit(0))


def _after_first_gt(text: Column) -> Column:
    """Everything after the first ">" (the element's content)."""
    return F.regexp_replace(text, "^" + _ATTRIBUTES + ">", "")


def explode_posts(pages: DataFrame) -> DataFrame:
    """One row per post of each page row, with ``pos`` and the page's post count.

    Page columns other than ``html`` are kept. Pages without posts give no
    row. Repeated deliveries of a page are not removed here.

    The count is taken before exploding so the post array is not carried
    into every output row, and ``posexplode_outer`` (then dropping the
    empty-page row) keeps the optimizer from inferring a second evaluation of
    the page regex as a pushed-down filter.
    """
    keys = ["page_id", "category", "region", "scrape_date"]
    # A projection for each step: what several later expressions read is computed once.
    cleaned = pages.select(*keys, clean_html(F.col("html")).alias("_page"))
    with_posts = cleaned.select(*keys, _bodies(F.col("_page")).alias("_posts")).select(
        *keys, F.size("_posts").cast("long").alias("n_posts"), "_posts"
    )
    return (
        with_posts.select(*keys, "n_posts", F.posexplode_outer("_posts").alias("pos", "_body"))
        .where(F.col("pos").isNotNull())
        .withColumn("pos", F.col("pos").cast("long"))
    )


def _strip_tags(fragment: Column) -> Column:
    return F.regexp_replace(fragment, "</?[A-Za-z]" + _ATTRIBUTES + ">", "")


def _attribute_raw(tag: Column, name: str) -> Column:
    """Value of attribute ``name`` in a start tag, quotes removed, not decoded; null if absent."""
    pattern = "(?is)\\s" + name + "\\s*=\\s*(\"[^\"]*\"|'[^']*'|[^\\s\"'>]+)"
    raw = F.regexp_extract(tag, pattern, 1)
    return F.when(raw != F.lit(""), F.regexp_replace(raw, "^([\"'])(.*)\\1$", "$2"))


def _hood_markup(body: Column, hood: Column) -> Column:
    """``hood``, the neighborhood element from the end of its start tag on, up to its own end tag; "" if there is none."""
    deep = F.concat(F.lit(">"), inner_markup(F.regexp_extract(body, HOOD_TAG + ">(.*)", 1), "span"))
    return F.when(nested_twice(hood, "span"), F.coalesce(deep, hood)).otherwise(hood)


def post_fields(posts: DataFrame) -> DataFrame:
    """Raw field texts of each post plus the element-presence flags.

    Four projections, each referring to the previous one's columns, so
    every regular expression runs once per post: scan the post for the four
    elements, follow nested ones to their end, cut out their text, then decode
    character references.
    """
    body = F.col("_body")
    keep = [c for c in posts.columns if c != "_body"]
    scanned = posts.select(
        *keep,
        F.regexp_extract(body, TIME_TAG, 1).alias("_time"),
        F.regexp_extract(body, HOOD_SPAN, 1).alias("_hood"),
        F.regexp_extract(body, TITLE_ANCHOR, 1).alias("_title"),
        F.regexp_extract(body, FIRST_ANCHOR, 1).alias("_a"),
        "_body",
    ).select(*keep, "_time", _hood_markup(body, F.col("_hood")).alias("_hood"), "_title", "_a")
    has_time = F.col("_time") != F.lit("")
    has_title = F.col("_title") != F.lit("")
    cut = scanned.select(
        *keep,
        has_time.alias("_has_time"),
        has_title.alias("_has_title"),
        F.when(has_time, _attribute_raw(F.concat(F.lit(" "), F.col("_time")), "datetime")).alias("_dt"),
        F.when(F.col("_hood") != "", _strip_tags(_after_first_gt(F.col("_hood")))).alias("_hood_text"),
        F.when(has_title, _strip_tags(_after_first_gt(F.col("_title")))).alias("_title_text"),
        F.when(
            has_title,
            _attribute_raw(F.concat(F.lit(" "), F.regexp_extract(F.col("_title"), "^" + _ATTRIBUTES + ">", 0)), "href"),
        ).alias("_href"),
        F.when(F.col("_a") != "", _strip_tags(_after_first_gt(F.col("_a")))).alias("_price_text"),
    )
    return cut.select(
        *keep,
        "_has_time",
        "_has_title",
        decode_entities(F.col("_dt"), in_attribute=True).alias("datetime_text"),
        decode_entities(F.col("_hood_text")).alias("hood_text"),
        decode_entities(F.col("_title_text")).alias("title_text"),
        decode_entities(F.col("_price_text")).alias("price_text"),
        decode_entities(F.col("_href"), in_attribute=True).alias("post_link"),
    )


def with_listing_columns(fields: DataFrame, post_price: Column) -> DataFrame:
    """Raw posts with the columns of a listing: their fields cleaned, and ``post_price``."""
    return fields.withColumns(
        {
            "post_datetime": parse_post_datetime(F.col("datetime_text")),
            "neighborhood": trim_leading_space(strip_parentheses(F.col("hood_text"))),
            "post_title_text": F.col("title_text"),
            "post_price": post_price,
            "id": listing_id(F.col("post_link"), F.col("scrape_date")),
        }
    )


def classify_posts(
    fields: DataFrame, min_price: int = MIN_PRICE, drop_last: bool = True, allow_thousands: bool = False
) -> DataFrame:
    """Add the cleaned listing columns and ``reason``, the first rule a post fails.

    ``reason`` is null for a post that becomes a listing. The last post of
    each page is never read (``drop_last``), matching how the collector has
    always skipped it.
    """
    parsed = with_listing_columns(fields, parse_price(F.col("price_text"), allow_thousands))
    reason = (
        F.when(F.lit(drop_last) & (F.col("pos") == F.col("n_posts") - 1), F.lit("last_row"))
        .when(F.col("hood_text").isNull(), F.lit("no_neighborhood"))
        .when(~F.col("_has_time"), F.lit("no_time"))
        .when(~F.col("_has_title") | F.col("post_link").isNull(), F.lit("no_title"))
        .when(F.col("post_datetime").isNull(), F.lit("bad_time"))
        .when(F.col("post_price").isNull(), F.lit("bad_price"))
        .when(F.col("post_price") < F.lit(min_price), F.lit("below_floor"))
    )
    return parsed.withColumn("reason", reason)


def classified_posts(
    pages: DataFrame, min_price: int = MIN_PRICE, drop_last: bool = True, allow_thousands: bool = False
) -> DataFrame:
    """Every post of every page row with its raw fields, listing columns and reason."""
    return classify_posts(post_fields(explode_posts(pages)), min_price, drop_last, allow_thousands)


def is_accepted() -> Column:
    """True for a post that becomes a listing."""
    return F.col("reason").isNull()


def accepted(classified: DataFrame) -> DataFrame:
    """Posts that become listings, with the parsed listing columns."""
    return classified.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """Posts that do not, with their raw fields and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(*RAW_POST_COLUMNS, "reason")


def raw_posts(classified: DataFrame) -> DataFrame:
    """Raw field texts only."""
    return classified.select(*RAW_POST_COLUMNS)


def one_per_post(df: DataFrame) -> DataFrame:
    """Count a repeated page delivery once: one row per (page_id, pos).

    Repeated deliveries are identical, so any copy will do; this shuffles
    the extracted post rows, never the page markup. Apply it to classified
    posts before ``accepted``/``rejected``: a filter above this aggregate
    cannot be pushed below it, so the extraction is evaluated once per post
    instead of once in a pushed-down filter and again in the projection.
    """
    return df.dropDuplicates(["page_id", "pos"])
