"""Reading the corpus tables, and results that several later steps read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.session import scratch_dir

#: Stands for a missing id inside the operators, so that such rows sort last.
NO_ID = (1 << 63) - 1


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read again.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: bool = False) -> DataFrame:
    """``doc_id`` and ``text`` alone, without nulls: ``NO_ID`` and the empty text stand for them.

    With ``carry``, ``doc`` holds all columns but the text as they were given.
    """
    rest = [F.struct(*(docs[c] for c in docs.columns if c != text_column)).alias("doc")] if carry else []
    return docs.select(F.coalesce(docs[id_column].cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"), *rest)


def carried(df: DataFrame, columns: list[str], text_column: str = "text") -> DataFrame:
    """The given ``columns`` again, from ``doc`` and the text that ``df`` has now."""
    return df.select(*(df["text"].alias(c) if c == text_column else df["doc"][c].alias(c) for c in columns))


def public_id(column: str = "doc_id"):
    """The id as it was given: ``NO_ID`` back to null."""
    return F.when(F.col(column) != NO_ID, F.col(column))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its ``len + 1`` offsets into them, without a copy."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets.astype(np.int64)


def slices(offsets: np.ndarray, most: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each; a longer row makes a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, rows)
        first = last
