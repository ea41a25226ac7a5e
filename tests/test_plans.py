"""Physical plans keep the properties the jobs rely on at scale."""

from rentlens.operators import extract as X
from rentlens.operators.merge import first_sightings
from rentlens.plans import dashboard, pages
from rentlens.sources.tables import read_result_pages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


import pytest


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    # A cached copy of a table would replace its Parquet scan in the plan.
    spark.catalog.clearCache()


def plan_text(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_selection_reaches_the_scan(spark, sf001):
    text = plan_text(dashboard.daily_median_series(spark, sf001))
    assert "PushedFilters: [" in text and "In(neighborhood" in text
    assert "GreaterThanOrEqual(post_price,1000)" in text and "LessThanOrEqual(post_price,2000)" in text
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "post_link" not in schema and "page_id" not in schema  # only the needed columns are read


def test_analytic_queries_run_without_python(spark, sf001):
    for name in ("daily_median_series", "common_median_rent", "recent_posts", "below_median_posts",
                 "median_price_per_date", "all_time_neighborhood_prices"):
        text = plan_text(getattr(dashboard, name)(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), name
    text = plan_text(pages.parse_result_pages(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_page_regex_is_evaluated_once(spark, sf001):
    df = pages.parse_result_pages(spark, sf001)
    executed = df._jdf.queryExecution().executedPlan().toString()
    # The page pattern and each field pattern appear exactly once: no
    # pushed-down filter or duplicated projection evaluates them again.
    for pattern in (X.POST_PATTERN, X.HOOD_SPAN, X.TIME_TAG, X.TITLE_ANCHOR):
        assert executed.count(pattern) == 1, pattern


def test_first_sighting_is_limited_before_the_shuffle(spark, sf001):
    df = first_sightings(X.classified_posts(read_result_pages(spark, sf001)), X.is_accepted())
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_common_statistics_need_no_join(spark, sf001):
    from rentlens.operators.stats import common_price_stat
    from pyspark.sql import functions as F

    df = common_price_stat(dashboard.enriched(spark, sf001), F.col("size").isin("studio"), "median")
    assert "Join" not in plan_text(df)
