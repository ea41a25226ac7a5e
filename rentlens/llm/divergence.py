"""How the vocabulary of each source departs from that of its language and of the language's other sources.

Every language keeps the terms that enough of its documents hold. A language or
a source of it gives each of them a share, smoothed so that none is zero, in
whole parts of a thousand million. Two shares p and q of a term differ by
(p - q)^2 / (p + q), rounded down; all of it is whole-number arithmetic.

Which terms set a source apart most is found without ranking them all. A term
that a source has more often, and its language less often, than another one
differs at least as much. So a term can't be among the k first if k others beat
it in both counts and come earlier in the alphabet. Each partition keeps the terms
that fewer than k others beat; what the partitions keep is merged in the same
way, and only the few terms left are ranked by their exact difference.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm.tables import read_table, stored

PARTS = 1_000_000_000
#: A-Z in lower case, other letters and all non-ASCII characters as they are, the rest blank.
_TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
#: Terms that a task counts before it hands them on.
MOST_TERMS = 1 << 19
#: Sources of one language that a task compares at a time with as many others.
BLOCK = 128


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each source, and the documents that hold it, summed over many documents."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def summed() -> pa.RecordBatch:
        langs, sources, terms, n, held = [], [], [], [], []
        for (lang, source), (found, docs) in counts.items():
            langs += [lang] * len(found)
            sources += [source] * len(found)
            terms += found
            n += found.values()
            held += map(docs.__getitem__, found)
        columns = [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(held, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
            found, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            terms = text.as_py().encode().translate(_TERM_BYTES).split()
            size -= len(found)
            found.update(terms)
            docs.update(set(terms))
            size += len(found)
            if size >= MOST_TERMS:
                yield summed()
                counts, size = {}, 0
    yield summed()


def skyband(count: np.ndarray, common: np.ndarray, terms: list[str], k: int) -> np.ndarray:
    """Places of the terms that fewer than ``k`` others beat.

    One beats another with a ``count`` as high or higher, a ``common`` count as low
    or lower, and a name that sorts earlier.
    """
    name = np.empty(len(terms), np.int64)
    name[sorted(range(len(terms)), key=terms.__getitem__)] = np.arange(len(terms))
    order = np.lexsort((name, common, -count))
    kept = order[:0]
    # Whoever beats a term comes before it here. If k do, k of those are themselves kept.
    for i in range(0, len(order), 512):
        both = np.r_[kept, order[i : i + 512]]
        c, m, a = count[both], common[both], name[both]
        beaten = np.zeros(len(order[i : i + 512]), np.int64)
        for j in range(0, len(both), 4096):
            x = slice(j, j + 4096)
            y = slice(len(kept), None)
            beaten += ((c[x, None] >= c[None, y]) & (m[x, None] <= m[None, y]) & (a[x, None] < a[None, y])).sum(axis=0)
        kept = np.r_[kept, order[i : i + 512][beaten < k]]
    return kept


def _keep_best(k: int, most_waiting: int = 1 << 14):
    """Of rows that come source by source, those in the source's skyband."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        group, size, limit = None, 0, most_waiting

        def best() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            rows = rows.take(skyband(rows["n"].to_numpy(), rows["common"].to_numpy(), rows["term"].to_pylist(), k))
            return rows.combine_chunks().to_batches()[0]

        for batch in batches:
            langs, sources = batch["lang"].to_pylist(), batch["source"].to_pylist()
            first = 0
            for i in range(1, len(langs) + 1):
                if i < len(langs) and langs[i] == langs[first] and sources[i] == sources[first]:
                    continue
                if waiting and group != (langs[first], sources[first]):
                    yield best()
                    waiting, size, limit = [], 0, most_waiting
                group = langs[first], sources[first]
                waiting.append(batch.slice(first, i - first))
                size += i - first
                first = i
                if size >= limit:
                    waiting = [best()]
                    size = len(waiting[0])
                    limit = size + most_waiting
        if waiting:
            yield best()

    return keep


def _flat(shares: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and share of every entry of a column of lists."""
    flat = shares.flatten()
    rows = np.repeat(np.arange(len(shares)), shares.value_lengths().to_numpy())
    return rows, flat.field("at").to_numpy(), flat.field("share").to_numpy()


def _differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums, over all terms given, the differences between the sources of two blocks."""
    sums: dict[tuple[str, int, int], np.ndarray] = {}

    def summed() -> pa.RecordBatch:
        rows = [(*key, total.shape[1], total.reshape(-1)) for key, total in sums.items()]
        columns = zip(*rows, strict=True) if rows else [()] * 5
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "x", "y", "width", "sums"])

    for batch in batches:
        keys = list(zip(batch["lang"].to_pylist(), batch["x"].to_pylist(), batch["y"].to_pylist(), strict=True))
        sides = [(batch[f"absent_{side}"], *_flat(batch[f"shares_{side}"])) for side in "xy"]
        for key in set(keys):
            own = np.array([k == key for k in keys])
            place = np.cumsum(own) - 1
            shares = []
            for absent, rows, at, share in sides:
                share_of = np.tile(np.array(absent[int(own.argmax())].as_py(), np.int64), (int(own.sum()), 1))
                mine = own[rows]
                share_of[place[rows[mine]], at[mine]] = share[mine]
                shares.append(share_of)
            p, q = shares
            total = np.stack([((p[:, i : i + 1] - q) ** 2 // (p[:, i : i + 1] + q)).sum(axis=0) for i in range(p.shape[1])])
            sums[key] = sums[key] + total if key in sums else total
        if len(sums) >= 64:
            yield summed()
            sums = {}
    yield summed()


def _share(count: str, total: str):
    """``count`` smoothed, in parts of ``PARTS``; decimals, as the product can exceed a long."""
    return F.expr(f"1 + cast({PARTS} as decimal(10, 0)) * cast({count} + 2 as decimal(19, 0)) div ({total} + 2 * vocabulary)")


def _difference(p: str, q: str):
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _source_pairs(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for each source and each other one of its language.

    Sources are numbered and compared in blocks, a term at a time. Sources that
    lack a term have the same share of it each time, which ``absent`` holds.
    """
    shares = kept.withColumn("share", _share("n", "total")).groupBy("lang", "term").agg(F.collect_list(F.struct("place", "share")).alias("shares"))
    numbered = sources.withColumn("block", F.expr(f"place div {BLOCK}"))
    absent = numbered.filter("vocabulary > 0").withColumn("share", _share("0", "total")).groupBy("lang", "block").agg(F.array_sort(F.collect_list(F.struct("place", "share")))["share"].alias("absent"))
    blocks = absent.select("lang", F.col("block").alias("x"), F.col("absent").alias("absent_x")).join(absent.select("lang", F.col("block").alias("y"), F.col("absent").alias("absent_y")), "lang").filter("x <= y")
    own = lambda side: F.expr(f"transform(filter(shares, s -> s.place div {BLOCK} = {side}), s -> struct(s.place % {BLOCK} as at, s.share as share))").alias(f"shares_{side}")
    rows = shares.join(blocks, "lang").select("lang", "x", "y", "absent_x", "absent_y", own("x"), own("y"))
    sums = rows.mapInArrow(_differ, "lang string, x long, y long, width long, sums array<long>").select("lang", "x", "y", "width", F.posexplode("sums").alias("at", "value"))
    sums = sums.select("lang", "x", "y", F.expr(f"x * {BLOCK} + at div width").alias("a"), F.expr(f"y * {BLOCK} + at % width").alias("b"), "value")
    both = sums.select("lang", "a", "b", "value").union(sums.filter("x < y").select("lang", "b", "a", "value"))
    sums = both.filter("a <> b").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    first = sources.select("lang", "source", F.col("place").alias("a"))
    second = sources.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = first.join(second, "lang").filter("a <> b").join(sums, ["lang", "a", "b"], "left")
    return pairs.select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def _telling_terms(kept: DataFrame, top: int) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` of the terms that a source has more often than its language, at least the ``top`` first."""
    rows = kept.withColumn("p", _share("n", "total")).withColumn("q", _share("common", "lang_total")).filter("p > q")
    rows = rows.select("lang", "source", "term", "n", "common", _difference("p", "q").alias("value"))
    kind = "lang string, source string, term string, n long, common long, value long"
    best = rows.sortWithinPartitions("lang", "source").mapInArrow(_keep_best(top), kind)
    best = best.repartition("lang", "source").sortWithinPartitions("lang", "source").mapInArrow(_keep_best(top), kind)
    return best.select("lang", "source", F.col("term").alias("item"), "value")


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language in ``docs``.

    Part ``pair`` compares the source with each other source of its language,
    summed over all terms that the language keeps; part ``term`` lists the ``top``
    terms that it has more often than its language. The greatest difference is
    first, and of equal ones the item that sorts first by its UTF-8 bytes.

    A null text, language or source counts as an empty one. Repeated rows are
    documents of their own. A language whose terms are all rare has
    differences of zero and no terms.
    """
    docs = docs.select(*(F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = docs.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    counts = stored(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("common"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).drop("docs")
    kept = stored(counts.drop("docs").join(terms, ["lang", "term"]), "kept-terms")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = kept.groupBy("lang", "term").agg(F.first("common").alias("common")).groupBy("lang").agg(F.sum("common").alias("lang_total"), F.count("*").alias("vocabulary"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1
    sources = docs.select("lang", "source").distinct().withColumn("place", place)
    sources = stored(sources.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0), "sources")
    kept = kept.join(sources, ["lang", "source"])

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _source_pairs(kept, sources).withColumn("rank", F.row_number().over(order))
    best = _telling_terms(kept, top).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    columns = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").union(columns(best, "term"))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of every source of the corpus."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
