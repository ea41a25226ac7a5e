"""Quality rules for documents, and robust outliers among their statistics.

Fixed rules reject texts that are very short or repeat themselves. The others
are compared with their own kind: for each language and source, the minimum
covariance determinant method estimates where the bulk of the documents lies,
and a document far from it, by Mahalanobis distance, is rejected. Where a source
has few documents, the estimate is that of the whole language, or of all.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.tables import read_table, stored

BLANK = r"[\x20\x09-\x0D]"
#: Least spread of each transformed statistic, so that near-constant ones don't reject ordinary texts.
FLOORS = {"symbols": 0.05, "word_length": 0.12, "repeats": 0.1, "lines": 0.15}
NAMES = tuple(FLOORS)
#: Share of a group's documents that the estimate rests on.
CORE = 0.75
#: What the covariance of the nearest ``CORE`` is of that of all, for four normally distributed statistics.
CORE_SPREAD = 0.673
#: Squared distance that one in a million documents exceeds if its group is normally distributed.
LIMIT = 33.4
#: Groups with fewer documents are judged by the estimate of a larger one.
LEAST_GROUP = 30


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of three that the text has more than once."""
    runs = F.when(F.size(words) < 3, F.array().cast("array<long>")).otherwise(F.transform(F.slice(words, 3, F.greatest(F.size(words), F.lit(1))), lambda w, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), w)))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return _let(placed, lambda p: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(p, lambda x, i: (x["run"] == F.get(p, i - 1)["run"]).eqNullSafe(True) | (x["run"] == F.get(p, i + 1)["run"]).eqNullSafe(True)),
            lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2),
        )))))

    return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))


def text_statistics(text: Column) -> Column:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text."""
    count = lambda x: x.cast("long")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(F.filter(F.split(text, f"{BLANK}+", -1), lambda w: w != ""), lambda words: F.struct(
        count(F.size(words)).alias("n_words"),
        count(F.length(F.array_join(words, ""))).alias("word_chars"),
        count(F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"),
        count(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
        count(_repeated_words(words)).alias("n_repeat_words"),
    ))


def _vector() -> dict[str, Column]:
    """Transformed statistics: shares by square root, which evens out their spread."""
    n = F.greatest("n_words", F.lit(1))
    return {
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "word_length": F.log1p(F.col("word_chars") / n),
        "repeats": F.sqrt(F.col("n_repeat_words") / n),
        "lines": F.sqrt(F.col("n_dup_lines") / n),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution in the factor ``l_row_column``."""
    solved: list[Column] = []
    for i, name in enumerate(NAMES):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest -= F.col(f"l_{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])


def _factored(moments: DataFrame) -> DataFrame:
    """Adds the Cholesky factor of each group's covariance ``c_row_column``."""
    for i in range(len(NAMES)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest -= F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            factor = F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", factor)
    return moments.select("kind", *(c for c in moments.columns if c[:2] in ("m_", "l_")))


def _estimate(vectors: DataFrame, steps: int) -> DataFrame:
    """Centre and factor for each group, from the documents nearest to the last estimate.

    Starts at the medians; each step takes the nearest ``CORE`` of the documents
    and estimates anew, which never raises the determinant.
    """
    middle = [F.percentile_approx(name, 0.5, 1000).alias(f"m_{i}") for i, name in enumerate(NAMES)]
    start = [F.lit(FLOORS[a] ** 2 if i == j else 0.0).alias(f"c_{i}_{j}") for i, a in enumerate(NAMES) for j in range(i + 1)]
    fit = _factored(vectors.groupBy("kind").agg(*middle).select("*", *start)).checkpoint()
    for _ in range(steps):
        far = vectors.join(fit, "kind").withColumn("far", _distance())
        edge = far.groupBy("kind").agg(F.percentile_approx("far", CORE, 1000).alias("edge"))
        core = far.join(edge, "kind").filter("far <= edge")
        means = [F.avg(name).alias(f"m_{i}") for i, name in enumerate(NAMES)]
        spread = [(F.covar_pop(a, NAMES[j]) / CORE_SPREAD + (FLOORS[a] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i, a in enumerate(NAMES) for j in range(i + 1)]
        fit = _factored(core.groupBy("kind").agg(*means, *spread)).checkpoint()
    return fit


def _judges(rows: DataFrame) -> DataFrame:
    """For each distinct ``kinds``: ``judge``, whose estimate it is judged by, and ``serves``, the estimates it is part of.

    ``kinds`` leads from a document's own group to all documents. The first with
    ``LEAST_GROUP`` documents that pass the fixed rules is the judge, or else the last.
    """
    groups = stored(rows.groupBy("kinds").agg(F.count_if(~F.col("base_failed")).alias("n")), "groups")
    each = groups.select("kinds", "n", F.posexplode("kinds").alias("level", "kind"))
    large = each.groupBy("kind").agg(F.sum("n").alias("size")).filter(F.col("size") >= LEAST_GROUP).select("kind")
    first = each.filter(F.col("level") < F.size("kinds") - 1).join(large, "kind").groupBy("kinds").agg(F.min(F.struct("level", "kind"))["kind"].alias("judge"))
    judged = stored(groups.join(first, "kinds", "left").select("kinds", F.coalesce("judge", F.element_at("kinds", -1)).alias("judge")), "judges")
    serves = each.join(judged.select(F.col("judge").alias("kind")).distinct(), "kind").groupBy("kinds").agg(F.collect_list("kind").alias("serves"))
    return judged.join(serves, "kinds")


def judge_quality(docs: DataFrame, limit: float = LIMIT, steps: int = 3, text_column: str = "text", group_columns: tuple[str, ...] = ("lang", "source"), carry: tuple[str, ...] | None = None) -> DataFrame:
    """The columns ``carry`` (all by default) in ``doc``, the text's ``stats``, ``base_failed``, ``distance`` and ``kept``.

    ``limit`` is the squared distance beyond which a document is an outlier. A
    null text has no words and fails the fixed rules, as does every text of
    fewer than 50 words, or with over half of its words in repeated runs of
    three. Missing group values form a group of their own. A group of fewer than
    30 documents that pass these rules is judged by the documents that share all
    but the last of ``group_columns``, and so on up to all documents.
    """
    values = [F.coalesce(docs[c].cast("string"), F.lit("\0")) for c in group_columns]
    kinds = F.array(*(F.xxhash64(F.lit(n), *values[:n]) for n in range(len(values), -1, -1)))
    rows = docs.select(F.struct(*(docs[c] for c in carry or docs.columns)).alias("doc"), kinds.alias("kinds"), text_statistics(F.coalesce(docs[text_column], F.lit(""))).alias("stats"))
    failed = (F.col("stats.n_words") < 50) | (F.col("stats.n_repeat_words") * 100 > F.col("stats.n_words") * 50)
    rows = stored(rows.select("*", failed.alias("base_failed")), "text-statistics")
    vectors = rows.select("*", "stats.*").select("doc", "kinds", "stats", "base_failed", *(v.alias(k) for k, v in _vector().items()))
    judges = stored(_judges(rows), "quality-groups")
    members = vectors.filter("not base_failed").join(judges, "kinds").select(F.explode("serves").alias("kind"), *NAMES)
    fit = stored(judges.join(_estimate(members, steps).withColumnRenamed("kind", "judge"), "judge").drop("judge", "serves"), "quality-estimates")
    judged = vectors.join(fit, "kinds", "left").select("doc", "stats", "base_failed", _distance().alias("distance"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict for every document of the corpus."""
    return judge_quality(read_table(spark, tables_dir, "documents"), carry=("doc_id",)).select("doc.doc_id", "stats.*", "base_failed", "distance", "kept")
