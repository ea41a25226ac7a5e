"""Export query results as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.plans.dashboard import RECENT_POST_COLUMNS, recent_posts
from rentlens.session import scratch_dir

# ISO-8601 text for dates and zone-free timestamps; nulls kept as JSON null.
JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "ignoreNullFields": "false",
}


def as_json_records(ranked: DataFrame, columns: list[str]) -> DataFrame:
    """(rank, record): each row's ``columns`` as one JSON object."""
    return ranked.select("rank", F.to_json(F.struct(*columns), JSON_OPTIONS).alias("record"))


def export_recent_posts_json(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    neighborhoods=None, price_low=None, price_high=None, sizes=None, table: str = "rooms",
) -> DataFrame:
    """Write the recent-posts result as JSON lines to ``out_dir``; return (rank, record).

    Each written line is one listing with every column and its rank; the
    returned records hold the nine listing columns.
    """
    out = out_dir or scratch_dir(spark, "recent-posts-json")
    ranked = recent_posts(spark, tables_dir, neighborhoods, price_low, price_high, sizes, table)
    ranked.write.mode("errorifexists").options(**JSON_OPTIONS).json(out)
    written = spark.read.schema(ranked.schema).options(**JSON_OPTIONS).json(out)
    return as_json_records(written, RECENT_POST_COLUMNS)
