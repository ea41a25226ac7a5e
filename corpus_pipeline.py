"""Prepares a corpus of documents for training, stage by stage.

``STAGES`` lists the stages in order. Each is a function of (spark, docs,
tables_dir) that takes what the stage before has kept; all but the last return
the columns of ``documents``. ``run`` applies them, with a table written after
each, so that a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.decontamination import contaminated, find_benchmark
from rentlens.llm.lines import drop_repeated_lines
from rentlens.llm.near_duplicates import near_duplicates
from rentlens.llm.packing import pack_sequences
from rentlens.llm.quality import judge_quality
from rentlens.llm.tables import carried, read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that fail the quality rules or are outliers among their kind."""
    return judge_quality(docs).filter("kept").select("doc.*")


def drop_known_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes repeated lines out of all documents but the first; one that had no other lines goes."""
    kept = drop_repeated_lines(docs, carry=True)
    left = kept.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return carried(left, docs.columns).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Rows without an id are told apart by their texts; they go if they are like a
    document with an id, and one of each group of them stays otherwise. Rows that
    share an id stay or go together.
    """
    # numbers beyond all ids
    by_text = F.expr("4611686018427387904 + (xxhash64(text) & 4611686018427387903)")
    key = F.coalesce(docs["doc_id"].cast("long"), by_text)
    judged = near_duplicates(docs.select(key.alias("doc_id"), "text"))
    others = judged.filter("not kept").select(F.col("doc_id").alias("other")).distinct().checkpoint()
    left = docs.join(others, key == F.col("other"), "left_anti")
    nameless = F.col("doc_id").isNull() & F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return left.filter(~nameless).union(left.filter(nameless).dropDuplicates(["text"]))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents of which a twentieth or more is benchmark text."""
    found = find_benchmark(docs, read_table(spark, tables_dir, "benchmark"), carry=True)
    return carried(found.filter(~contaminated(found)), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences of 1,024."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("repeated lines", drop_known_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
