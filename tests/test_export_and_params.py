"""JSON export round trip, and dashboard queries with non-default selections."""

import datetime as dt
import json

import pytest

from rentlens.plans import dashboard, export
from rentlens.plans.sql import reference_sql


def test_json_records_round_trip(spark, odd_dir, scratch):
    ranked = {r["rank"]: r for r in dashboard.recent_posts(spark, odd_dir).collect()}
    records = export.export_recent_posts_json(spark, odd_dir, f"{scratch}/json").collect()
    assert sorted(r["rank"] for r in records) == sorted(ranked)
    for r in records:
        obj = json.loads(r["record"])
        row = ranked[r["rank"]]
        assert set(obj) == set(dashboard.RECENT_POST_COLUMNS)
        for col in dashboard.RECENT_POST_COLUMNS:
            value = row[col]
            if isinstance(value, dt.datetime):
                value = value.strftime("%Y-%m-%dT%H:%M:%S")
            elif isinstance(value, dt.date):
                value = value.isoformat()
            assert obj[col] == value, col
    # The written folder holds one JSON object per line, rank included.
    lines = spark.read.text(f"{scratch}/json").collect()
    assert len(lines) == len(records)
    assert all("rank" in json.loads(x.value) for x in lines)


SELECTIONS = [
    (["Alder Row", "Marrow Park", "No Such Place"], 900, 1500, ["studio", "other"]),
    (["Kestrel Heights"], 2000, 1000, ["studio"]),
    ([], 1000, 2000, ["studio"]),
]


def _sql_with(name, hoods, low, high, sizes):
    sql = reference_sql(name)
    quoted = ", ".join("'" + h.replace("'", "''") + "'" for h in hoods) or "NULL"
    sql = sql.replace("('Kestrel Heights', 'Alder Park', 'Alder Flats')", f"({quoted})")
    sql = sql.replace("BETWEEN 1000 AND 2000", f"BETWEEN {low} AND {high}")
    sizes_sql = ", ".join(f"'{s}'" for s in sizes) or "NULL"
    return sql.replace(
        "('studio', 'one bedroom', 'two bedroom', 'three bedroom', 'four bedroom', 'five bedroom', 'other')",
        f"({sizes_sql})",
    )


def test_series_in_order_of_date(spark, sf001):
    from rentlens.plans import dashboard

    for series in (dashboard.daily_post_series, dashboard.daily_median_series):
        rows = [tuple(r) for r in series(spark, sf001, ordered=True).collect()]
        assert rows == sorted(series(spark, sf001).collect(), key=lambda r: (r["post_date"], r["neighborhood"])) and rows
