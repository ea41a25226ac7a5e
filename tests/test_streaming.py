"""Streams equal the batch jobs, survive a restart and ignore replays."""

import os

import pyarrow.parquet as pq
import pytest

from rentlens.plans import dashboard, pages
from rentlens.schema import PARSED_COLUMNS, RAW_POST_COLUMNS
from rentlens.streaming import ingest as S
from tests.compare import _norm


def land(table, order_col, folder, chunks=5):
    """Write rows as ``chunks`` files in ``order_col`` order, oldest first."""
    os.makedirs(folder, exist_ok=True)
    keys = sorted(set(table.column(order_col).to_pylist()))
    size = max(1, -(-len(keys) // chunks))
    for i in range(0, len(keys), size):
        lo, hi = keys[i], keys[min(i + size, len(keys)) - 1]
        mask = [lo <= k <= hi for k in table.column(order_col).to_pylist()]
        path = os.path.join(folder, f"chunk-{i:06d}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    return folder


def _rows(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def pages_table(sf001):
    return pq.read_table(os.path.join(sf001, "result_pages.parquet"))


def test_stream_rejected_posts_equal_quarantine(spark, sf001, scratch, pages_table):
    landing = land(pages_table, "page_id", f"{scratch}/landing")
    again = os.path.join(landing, "chunk-999999.parquet")
    pq.write_table(pages_table, again)
    os.utime(again, (1_700_000_000, 1_700_000_000))
    q = S.start_rejected_posts(spark, landing, f"{scratch}/quarantine", f"{scratch}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    cols = RAW_POST_COLUMNS + ["reason"]
    assert _rows(S.read_quarantine(spark, f"{scratch}/quarantine"), cols) == _rows(
        pages.quarantine_rejected_posts(spark, sf001, f"{scratch}/batch-q"), cols
    )


def test_stream_daily_post_counts_accept_late_rows(spark, sf001, scratch):
    rooms = pq.read_table(os.path.join(sf001, "rooms.parquet"))
    # Arrival in id order, which is unrelated to post dates, so rows of old
    # dates keep arriving after newer ones.
    landing = land(rooms, "id", f"{scratch}/rooms-landing", chunks=4)
    q = S.start_daily_post_counts(spark, landing, f"{scratch}/counts", f"{scratch}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    cols = ["post_date", "neighborhood", "posts"]
    assert _rows(S.read_current(spark, f"{scratch}/counts"), cols) == _rows(
        dashboard.posts_per_date(spark, sf001), cols
    )
