"""Elements that hold others of their own kind, found by counting how deep they are.

Regular expressions find where an element ends as long as none of its kind is
nested in it more than once. Here markup is cut at the tags that matter, and one
pass over the pieces keeps count of the elements that are open. It is slower, so
callers use it where such nesting occurs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_twice(markup: Column, name: str) -> Column:
    """Whether an element ``name`` (a pattern) starts inside another one."""
    between = rf"[^<]*+(?:<(?!/?{name}\b)[^<]*+)*+"
    return markup.rlike(rf"(?is)<{name}\b{between}<{name}\b")


def inner_markup(rest: Column, name: str) -> Column:
    """What an element ``name`` holds, given the markup behind its start tag.

    Null if its end tag is missing.
    """
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("depth"), F.lit(False).alias("closed"))

    def step(found: Column, piece: Column) -> Column:
        closes = piece.rlike(rf"(?i)^</{name}\b")
        opens = piece.rlike(rf"(?i)^<{name}\b")
        last = found["closed"] | (closes & (found["depth"] == 0))
        return F.when(last, F.struct(found["text"].alias("text"), F.lit(0).alias("depth"), F.lit(True).alias("closed"))).otherwise(
            F.struct(
                F.concat(found["text"], piece).alias("text"),
                (found["depth"] + opens.cast("int") - closes.cast("int")).alias("depth"),
                F.lit(False).alias("closed"),
            )
        )

    pieces = F.split(rest, rf"(?i)(?=</?{name}\b)", -1)
    return F.aggregate(pieces, start, step, lambda found: F.when(found["closed"], found["text"]))


def list_items(markup: Column, start_tag: str) -> Column:
    """What each list item whose start tag matches ``start_tag`` holds, in order.

    An item ends with its end tag, the next item or the end of its list; items
    and ends of lists inside it don't count, however deep.
    """
    state = lambda items, text, depth: F.struct(items.alias("items"), text.alias("text"), depth.alias("depth"))
    nothing = F.lit(None).cast("string")  # no item is open

    def step(found: Column, piece: Column) -> Column:
        opens, closes = piece.rlike(r"(?i)^<[uo]l\b"), piece.rlike(r"(?i)^</[uo]l\b")
        inside = found["text"].isNotNull()
        ends = inside & (found["depth"] == 0) & (closes | piece.rlike(r"(?i)^</?li\b"))
        items = F.when(ends, F.concat(found["items"], F.array(found["text"]))).otherwise(found["items"])
        starts = (ends | ~inside) & piece.rlike(start_tag)
        text = F.when(starts, F.regexp_replace(piece, start_tag, "")).when(inside & ~ends, F.concat(found["text"], piece))
        depth = F.when(inside & ~ends, found["depth"] + opens.cast("int") - closes.cast("int")).otherwise(F.lit(0))
        return state(items, text, depth)

    pieces = F.split(markup, r"(?i)(?=</?(?:li|[uo]l)\b)", -1)
    whole = lambda found: F.when(found["text"].isNotNull(), F.concat(found["items"], F.array(found["text"]))).otherwise(found["items"])
    return F.aggregate(pieces, state(F.array().cast("array<string>"), nothing, F.lit(0)), step, whole)
