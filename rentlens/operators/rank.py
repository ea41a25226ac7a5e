"""1-based positions in a total order, computed without a one-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. ``global_rank`` instead range-partitions and sorts the rows (the same
exchange as ``orderBy``), tags each row with its partition and position,
counts rows per partition, and adds the running total of the earlier
partitions. The per-partition count table has one row per shuffle partition,
so it is broadcast with a known bound. The tagged rows are checkpointed to
the shared checkpoint folder first, so both passes see the same tags even if
an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1-based position under ``order`` (must be a total order)."""
    tagged = (
        df.orderBy(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = tagged.withColumns(
        {
            "_part": F.shiftright(F.col("_rid"), _POS_BITS),
            "_pos": F.col("_rid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
        }
    )
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long"))
        .drop("_rid", "_part", "_pos", "_offset")
    )


def bounded_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Rank a result whose row count is bounded by a caller-supplied list.

    Used where the rows are at most the selected neighborhoods, so a single
    ordered window is cheap and provably small.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
