"""Listings from a relational database, read in parallel partitions.

The collector historically appended to ``rooms`` and ``apartments`` tables
in a relational database. ``read_listings_jdbc`` reads such a table with
Spark's JDBC source, split into ``num_partitions`` range partitions over a
numeric column (by default the epoch day of ``scrape_date``), so each
executor reads its own slice; the bounds come from one small query. Only
the listing columns are selected, so the database returns nothing else, and
Spark pushes simple filters into the generated SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.schema import LISTING_COLUMNS, LISTING_SCHEMA

# Epoch-day expression per database dialect, used as the partition column.
EPOCH_DAY_SQL = {
    "postgresql": "(scrape_date - DATE '1970-01-01')",
    "derby": "{fn TIMESTAMPDIFF(SQL_TSI_DAY, TIMESTAMP('1970-01-01 00:00:00'), CAST(scrape_date AS TIMESTAMP))}",
}


def _dialect(url: str) -> str:
    return url.split(":")[1] if url.startswith("jdbc:") else url


def read_listings_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
    partition_sql: str | None = None,
) -> DataFrame:
    """Read a stored listing table over JDBC in ``num_partitions`` slices.

    ``partition_sql`` is a numeric SQL expression to split on; by default
    the epoch day of ``scrape_date`` for the URL's dialect.
    """
    props = {"preferTimestampNTZ": "true"} | dict(properties or {})  # post times have no zone
    part = partition_sql or EPOCH_DAY_SQL.get(_dialect(url))
    if part is None:
        raise ValueError(f"no default partition expression for {url!r}; pass partition_sql")
    cols = ", ".join(LISTING_COLUMNS)
    source = f"(SELECT {cols}, {part} AS part_key FROM {table}) listing_rows"
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({part}) AS lo, MAX({part}) AS hi FROM {table}) b", properties=props)
        .first()
    )
    if bounds is None or bounds[0] is None:
        return spark.createDataFrame([], LISTING_SCHEMA)
    raw = spark.read.jdbc(
        url,
        source,
        column="part_key",
        lowerBound=int(bounds[0]),
        upperBound=int(bounds[1]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA.fields])


def write_listings_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append listing rows to a database table (created if missing)."""
    df.select(*LISTING_COLUMNS).write.mode("append").jdbc(url, table, properties=dict(properties or {}))
