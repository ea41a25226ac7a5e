"""Declared-schema readers for the project's Parquet tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Schemas are declared, never inferred, so
a drifted file fails fast instead of silently changing column types, and the
scan reads only the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rentlens.schema import (
    LISTING_SCHEMA,
    RESULT_PAGE_SCHEMA,
    SEARCH_SET_SCHEMA,
    VIEW_REQUEST_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base and not base.startswith("file:"):
        return candidate
    local = candidate[len("file:"):] if candidate.startswith("file:") else candidate
    if os.path.exists(local):
        return candidate
    return f"{base}/{name}"


def read_listings(spark: SparkSession, tables_dir: str, table: str = "rooms") -> DataFrame:
    """Stored listing table ``rooms`` or ``apartments``."""
    return spark.read.schema(LISTING_SCHEMA).parquet(table_path(tables_dir, table))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the scan yields fewer tasks than cores.

    Page markup is large per row and parsing it is CPU-bound, while a
    Parquet row group is the smallest unit a scan can split. When a few big
    row groups would leave most cores idle, the rows are dealt round-robin
    to one partition per core first; with enough input splits nothing moves.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_result_pages(spark: SparkSession, tables_dir: str, spread_rows: bool = True) -> DataFrame:
    """Saved result pages, as delivered (repeated deliveries included)."""
    pages = spark.read.schema(RESULT_PAGE_SCHEMA).parquet(table_path(tables_dir, "result_pages"))
    return spread(pages) if spread_rows else pages


def stream_result_pages(
    spark: SparkSession, pages_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Result pages as a stream over a folder that receives Parquet files."""
    reader = spark.readStream.schema(RESULT_PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(pages_path)


def read_search_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searches one collection run performs."""
    return spark.read.schema(SEARCH_SET_SCHEMA).parquet(table_path(tables_dir, "search_sets"))


def read_view_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged dashboard selections, as logged (repeats included)."""
    return spark.read.schema(VIEW_REQUEST_SCHEMA).parquet(table_path(tables_dir, "view_requests"))
