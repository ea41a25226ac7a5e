"""Joining rows back to per-key statistics when some keys are very hot.

Patterns like "each post against its neighborhood's median" join every row
to a one-row-per-key table. A hash join sends all rows of a key to one task,
so a neighborhood (or a link's copies) holding a third of the rows would
make one task do a third of the work. ``join_key_stats`` splits such keys
explicitly:

1. keys whose row count is at least ``hot_fraction`` of all rows are hot;
   there are at most 1 / hot_fraction of them, so that list is broadcast
   with a known bound;
2. rows of hot keys get a salt from a hash of their own columns (spread over
   ``buckets`` values), other rows salt 0;
3. the statistics row of each hot key is replicated once per salt value;
4. the join runs on (key, salt), so a hot key's rows spread over ``buckets``
   tasks while each statistics row stays one row per task.

Adaptive skew handling remains on as a second line of defense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_FRACTION = 0.001
BUCKETS = 64


def join_key_stats(
    rows: DataFrame,
    stats: DataFrame,
    key: str | list[str],
    count_col: str,
    salt_cols: list[str],
    how: str = "inner",
    hot_fraction: float = HOT_FRACTION,
    buckets: int = BUCKETS,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """``rows`` joined to ``stats`` (one row per ``key``, with its row count).

    ``key_counts`` (key and ``count_col`` only) may supply the counts when
    they are cheaper to read there than from ``stats``. The counts, or else the
    statistics, are checkpointed: the total, the hot keys and the join read them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = (stats if key_counts is None else key_counts).checkpoint()
    stats = counts if key_counts is None else stats
    salted_rows, salted_stats = split_hot_keys(rows, stats, keys, counts, count_col, salt_cols, hot_fraction, buckets)
    return salted_rows.join(salted_stats, keys + ["_salt"], how).drop("_salt")


def split_hot_keys(
    rows: DataFrame, others: DataFrame, keys: list[str], counts: DataFrame, count_col: str, salt_cols: list[str],
    hot_fraction: float = HOT_FRACTION, buckets: int = BUCKETS,
) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``_salt`` that spreads the ``rows`` of hot keys; ``others`` repeat those keys for every salt.

    ``counts`` has the number of rows per key. It is read several times.
    """
    total = counts.agg(F.sum(count_col).alias("n")).first()["n"] or 0
    threshold = max(1.0, total * hot_fraction)
    hot = counts.where(F.col(count_col) >= F.lit(threshold)).select(*keys).withColumn("_hot", F.lit(True))
    # At most 1 / hot_fraction hot keys exist, so this side is small by construction.
    hot = F.broadcast(hot)
    salted_rows = rows.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(
            F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets))
        ).otherwise(F.lit(0)).cast("long"),
    ).drop("_hot")
    salted_others = others.join(hot, keys, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<bigint>"))
            .otherwise(F.array(F.lit(0).cast("bigint")))
        ),
    ).drop("_hot")
    return salted_rows, salted_others
