"""Fitted effects against a dense least-squares solver, and the rent model's queries."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.operators.effects import fit_effects
from rentlens.operators.enrich import enrich_listings
from rentlens.plans import rent_model
from rentlens.schema import LISTING_SCHEMA
from rentlens.sources.tables import read_listings


def _dense(rows):
    """Prediction of each row of (value, level, level, ...) from one column per level."""
    levels = sorted({(k, x) for _, *own in rows for k, x in enumerate(own)})
    place = {level: i for i, level in enumerate(levels)}
    design = np.zeros((len(rows), len(levels)))
    for i, (_, *own) in enumerate(rows):
        design[i, [place[k, x] for k, x in enumerate(own)]] = 1
    solution = np.linalg.lstsq(design, np.array([r[0] for r in rows]), rcond=None)[0]
    return lambda *own: sum(solution[place[k, x]] for k, x in enumerate(own))


def test_effects_equal_dense_solver(spark):
    rng = random.Random(5)
    rows = [(rng.gauss(7, 1), f"h{int(rng.expovariate(0.1))}", rng.choice("abc"), str(rng.choice([1, 2, 2, 3]))) for _ in range(800)]
    df = spark.createDataFrame(rows, "y double, place string, size string, month string")
    small, large = fit_effects(df, F.col("y"), "place", ["size", "month"])
    large = {r.place: r.effect for r in large.collect()}
    predict = _dense(rows)
    for _, place, size, month in rows:
        assert math.isclose(large[place] + small["size", size] + small["month", month], predict(place, size, month), abs_tol=1e-8)


def _learning_rows(spark, d):
    rows = enrich_listings(read_listings(spark, d, "rooms")).where("neighborhood is not null and post_price between 800 and 4000")
    return [(math.log(r.post_price), r.neighborhood, r.size, r.post_datetime.strftime("%Y-%m-01")) for r in rows.collect()]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_new_rooms_against_dense_solver(spark, test_data_root, which):
    d = f"{test_data_root}/{which}"
    rows = _learning_rows(spark, d)
    predict = _dense([r[:3] for r in rows])
    places, sizes = {r[1] for r in rows}, {r[2] for r in rows}
    stored = {r.post_link for r in read_listings(spark, d, "rooms").select("post_link").collect()}
    rated = rent_model.rate_new_rooms(spark, d).collect()
    assert rated and len({r.id for r in rated}) == len(rated) and not {r.id[:-11] for r in rated} & stored
    for r in rated:
        if r.neighborhood in places and r.size in sizes:
            assert math.isclose(r.expected_price, math.exp(predict(r.neighborhood, r.size)), rel_tol=1e-6)
            assert math.isclose(r.share, r.post_price / r.expected_price)
        else:
            assert r.expected_price is None and r.share is None


def test_index_against_dense_solver(spark, sf0001):
    rows = _learning_rows(spark, sf0001)
    predict = _dense(rows)
    found = {str(r.month): r.rent_index for r in rent_model.monthly_rent_index(spark, sf0001).collect()}
    _, place, size, _ = rows[0]
    for month, index in found.items():
        assert math.isclose(index, 100 * math.exp(predict(place, size, month) - predict(place, size, min(found))), rel_tol=1e-6)


def test_index_follows_prices_not_the_mix(spark):
    """Made-up rents: from May on all cost a tenth more, and the dearer place is posted more often."""
    rng = random.Random(6)
    rows = []
    for month, factor, dear in ((4, 1.0, 0.2), (5, 1.1, 0.8), (6, 1.1, 0.5)):
        for i in range(60):
            place, base = ("Elm Row", 2000) if rng.random() < dear else ("Oak End", 1000)
            day = dt.datetime(2020, month, 1 + i % 28, 9)
            rows.append((f"{month}-{i}", "rooms", "r", day, place, rng.choice(["studio", None]), round(base * factor), f"l{i}", day.date(), i, 0))
    found = {r.month.month: r for r in rent_model.rent_index(spark.createDataFrame(rows, LISTING_SCHEMA)).collect()}
    assert [round(found[m].rent_index, 6) for m in (4, 5, 6)] == [100, 110, 110] and found[4].posts == 60
    assert rent_model.rent_index(spark.createDataFrame([], LISTING_SCHEMA)).collect() == []
