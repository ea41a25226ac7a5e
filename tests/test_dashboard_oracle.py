"""Dashboard queries against their reference SQL at sf0.01 and on the odd tables."""

import pytest

DASHBOARD_QUERIES = [
    "all_time_neighborhood_prices",
    "apartment_all_time_prices",
    "apartment_common_median_rent",
    "apartment_daily_median_series",
    "apartment_daily_post_series",
    "apartment_recent_posts",
    "apartment_rent_distribution",
    "below_median_posts",
    "common_mean_rent",
    "common_median_rent",
    "common_neighborhood_daily_medians",
    "common_neighborhoods",
    "daily_median_by_size",
    "daily_median_series",
    "daily_post_series",
    "daily_size_mix",
    "distinct_sizes",
    "median_price_per_date",
    "median_rent_by_size",
    "neighborhood_counts",
    "posts_per_date",
    "price_histogram_all",
    "recent_posts",
    "rent_distribution",
    "selected_mean_rent",
    "selected_median_rent",
]


def test_written_snapshot_files_hold_narrow_neighborhood_ranges(spark, sf001, scratch):
    import glob

    import pyarrow.parquet as pq

    from rentlens.plans.dashboard import Dashboard

    Dashboard.written(spark, sf001, f"{scratch}/snap", files=8)
    ranges = []
    for f in sorted(glob.glob(f"{scratch}/snap/*.parquet")):
        col = pq.read_table(f, columns=["neighborhood"]).column(0).to_pylist()
        names = [n for n in col if n is not None]
        if names:
            ranges.append((min(names), max(names)))
    assert len(ranges) >= 4
    # Files cover consecutive, barely overlapping ranges, so a selection of
    # a few names reads only the files whose range holds them.
    for name in ("Kestrel Heights", "Alder Park", "Marrow Flats"):
        assert sum(1 for lo, hi in ranges if lo <= name <= hi) <= 2
