"""Result pages kept as plain HTML files, one per fetch.

Folders say which search a page belongs to and when it was fetched, the file
name is its id::

    category=rooms/region=harbor_side/scrape_date=2021-03-04/181.html

Category and region are percent-encoded as in web addresses, so any text can
stand there. Files that don't lie in such folders are no pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.schema import RESULT_PAGE_SCHEMA
from rentlens.sources.tables import spread

_LAYOUT = r"category=([^/]*)/region=([^/]*)/scrape_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]+)\.html$"


def page_file_name() -> Column:
    """Where the file of a row of pages belongs, relative to the folder of all."""
    return F.format_string(
        "category=%s/region=%s/scrape_date=%s/%s.html",
        F.url_encode("category"), F.url_encode("region"), F.col("scrape_date").cast("string"), F.col("page_id").cast("string"),
    )


def read_page_files(spark: SparkSession, pages_dir: str) -> DataFrame:
    """The pages saved below ``pages_dir``, with the columns of the table of result pages.

    Small files are read many to a task. Bytes that are no UTF-8 do not end the
    run. Empty files give no row.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.html").load(pages_dir)
    part = lambda group: F.regexp_extract("path", _LAYOUT, group)
    pages = files.where(F.col("path").rlike(_LAYOUT)).select(
        part(4).cast("long").alias("page_id"),
        F.url_decode(part(1)).alias("category"),
        F.url_decode(part(2)).alias("region"),
        part(3).cast("date").alias("scrape_date"),
        F.col("content").cast("string").alias("html"),
    )
    return spread(pages.select(*RESULT_PAGE_SCHEMA.fieldNames()))
