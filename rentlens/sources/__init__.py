"""Readers and writers: declared-schema Parquet tables, the listing store
(append-only rooms and apartments tables) and a partitioned JDBC reader."""
from rentlens.sources.tables import (
    read_listings,
    read_result_pages,
    read_search_sets,
    read_view_requests,
    stream_result_pages,
    table_path,
)

__all__ = [
    "read_listings",
    "read_result_pages",
    "read_search_sets",
    "read_view_requests",
    "stream_result_pages",
    "table_path",
]
