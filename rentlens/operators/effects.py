"""Least squares with several categorical factors, one of which may have very many levels.

The model is ``value = effect of the large factor + sum of effects of the small
ones``. Rows are first summed up per combination of levels. The effects of the large
factor (say, thousands of neighborhoods) are then eliminated by sums within each
of its levels, which leaves normal equations in the small factors' levels alone.
Only these few equations reach the driver; a dense solver would need a column
for every neighborhood.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _levels(cells: DataFrame, small: list[str]) -> DataFrame:
    """Rows and sum of each level of each small factor within each level of the large one."""
    levels = F.explode(F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in small)))
    return (
        cells.select("large", levels.alias("_l"), "n", "total")
        .groupBy("large", "_l.factor", "_l.level")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )


def fit_effects(rows: DataFrame, value: Column, large: str, small: list[str]) -> tuple[dict[tuple[str, str], float], DataFrame]:
    """The fit over all ``rows``, each weighing the same.

    Returns the effects of the small factors by (factor, level as text), and a
    table of ``large`` and its ``effect``. A prediction is the sum of one
    effect per factor. Effects are determined up to a shift between factors
    (the least-norm solution is taken); predictions for levels that the rows
    connect are not affected. The factors must not be null. The small ones may
    have some hundred levels together, whose pairs are collected.
    """
    cells = (
        rows.select(F.col(large).alias("large"), *small, value.alias("_value"))
        .groupBy("large", *small)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_value").alias("total"))
        .checkpoint()
    )
    within = cells.groupBy("large").agg(F.sum("n").alias("large_n"), F.sum("total").alias("large_total"))
    levels = _levels(cells, small).join(within, "large").checkpoint()

    # right side: what a level's rows sum up to beyond their large levels' means
    beyond = levels.groupBy("factor", "level").agg(F.sum(F.col("total") - F.col("n") * F.col("large_total") / F.col("large_n")).alias("beyond")).collect()
    place = {(r["factor"], r["level"]): i for i, r in enumerate(beyond)}
    matrix = np.zeros((len(place), len(place)))

    # left side: rows that two levels share, less what they share on average within large levels
    label = lambda f: F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level"))
    pairs = [cells.select(label(f).alias("x"), label(g).alias("y"), "n") for f in small for g in small]
    for r in reduce(DataFrame.unionByName, pairs).groupBy("x", "y").agg(F.sum("n").alias("n")).collect():
        matrix[place[tuple(r["x"])], place[tuple(r["y"])]] += r["n"]
    one = levels.select("large", "large_n", F.struct("factor", "level").alias("x"), F.col("n").alias("nx"))
    other = levels.select("large", F.struct("factor", "level").alias("y"), F.col("n").alias("ny"))
    for r in one.join(other, "large").groupBy("x", "y").agg(F.sum(F.col("nx") * F.col("ny") / F.col("large_n")).alias("n")).collect():
        matrix[place[tuple(r["x"])], place[tuple(r["y"])]] -= r["n"]
    solution = np.linalg.lstsq(matrix, np.array([r["beyond"] for r in beyond]), rcond=1e-9)[0] if place else []
    effects = {key: float(solution[i]) for key, i in place.items()}

    known = effect_table(rows, effects)
    explained = levels.join(F.broadcast(known), ["factor", "level"]).groupBy("large").agg(F.sum(F.col("n") * F.col("effect")).alias("explained"))
    large_effects = within.join(explained, "large").select(F.col("large").alias(large), ((F.col("large_total") - F.col("explained")) / F.col("large_n")).alias("effect"))
    return effects, large_effects


def effect_table(df: DataFrame, effects: dict[tuple[str, str], float]) -> DataFrame:
    """The small factors' effects as rows of ``factor``, ``level`` and ``effect``."""
    return df.sparkSession.createDataFrame([(*key, effect) for key, effect in effects.items()], "factor string, level string, effect double")
