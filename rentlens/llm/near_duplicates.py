"""Near-duplicate documents by b-bit MinHash.

Every document is the set of its distinct runs of five words. Documents whose
sets overlap by at least the wanted share (intersection over union) are
linked; a link is only made after both whole sets have been compared.

1. One pass over the texts keeps, for each document, the lowest two bits of
   384 minima, packed into twelve longs, and 38 band keys of five minima each.
   Two sets that overlap by 0.75 share a band with probability 0.99997.
2. Equal sets are folded into the one with the smallest id.
3. Documents that share a bucket form a family. Its core is what more than half
   of its members hold, and its hub the member closest to that. Documents are
   first compared with their hubs alone. One that is not linked to its hub can
   only be linked to members that differ from the core in the same shingles; they
   are found by those, see ``_differences``. So a group of thousands of copies
   costs links, not pairs, and no partner is left out.
4. Similarity is estimated by counting equal pairs of bits, corrected for those
   that agree by chance; pairs far below the threshold are dropped, the rest
   are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm.components import connected_components
from rentlens.llm.tables import NO_ID, id_and_text, public_id, read_table, slices, stored, utf8
from rentlens.llm.words import NOT_BLANK, find_words, hash_runs, hash_words, mix

WORDS = 5
MINIMA = 384
BAND = 5
BANDS = 38
LONGS = MINIMA * 2 // 64
#: The estimate's standard error is under 0.027; pairs over four of them too low are not compared.
SLACK = 0.11

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def _sets(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Id and sorted distinct shingle hashes of each row."""
    data, offsets = utf8(texts)
    ids = ids.to_numpy(zero_copy_only=False)
    for low, high in slices(offsets):
        starts, ends = find_words(data, offsets[low : high + 1], NOT_BLANK)
        hashes = hash_words(data, starts, ends)
        runs = hash_runs(hashes, WORDS)
        cuts = np.searchsorted(starts, offsets[low : high + 1])
        for row in range(low, high):
            a, b = cuts[row - low], cuts[row - low + 1]
            few = b - a < WORDS
            yield ids[row], hash_runs(hashes[a:b], b - a) if few and b > a else np.unique(runs[a : b - WORDS + 1]) if not few else runs[:0]


def _minima(shingles: np.ndarray) -> np.ndarray:
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(x), 2048):
        low = np.minimum(low, (_FACTORS[:, None] * x[None, i : i + 2048] + _TERMS[:, None]).min(axis=1))
    return low


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = np.arange(32, dtype=np.uint64) * np.uint64(2)
    for batch in batches:
        ids, sizes, sums, folds, minima = [], [], [], [], []
        for doc, shingles in _sets(batch["doc_id"], batch["text"]):
            ids.append(doc)
            sizes.append(len(shingles))
            mixed = mix(shingles + np.uint64(1))
            sums.append(np.add.reduce(mixed, dtype=np.uint64))
            folds.append(np.bitwise_xor.reduce(shingles, initial=np.uint64(0)))
            minima.append(_minima(shingles))
        if not ids:
            continue
        m = np.array(minima, np.uint64)
        bits = ((m & np.uint64(3)).reshape(len(m), LONGS, 32) << places).sum(axis=2, dtype=np.uint64)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(m), BANDS)).copy()
        for k in range(BAND):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + m[:, k : BANDS * BAND : BAND])
        lists = lambda x: pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.reshape(-1).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), np.array(sums, np.uint64).view(np.int64), np.array(folds, np.uint64).view(np.int64), lists(bits), lists(keys)],
            ["doc_id", "size", "sum", "fold", "bits", "bands"],
        )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = list(_sets(batch["doc_id"], batch["text"]))
        if rows:
            ends = np.cumsum([0, *(len(s) for _, s in rows)], dtype=np.int32)
            flat = np.concatenate([s for _, s in rows]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), pa.ListArray.from_arrays(ends, flat)], ["doc_id", "shingles"])


def _estimate(x: str, y: str):
    """Similarity from equal 2-bit minima, a quarter of which agree by chance."""
    unequal = " + ".join(f"bit_count(({x}[{i}] ^ {y}[{i}] | shiftrightunsigned({x}[{i}] ^ {y}[{i}], 1)) & 6148914691236517205L)" for i in range(LONGS))
    return F.expr(f"(1 - ({unequal}) / {MINIMA} - 0.25) / 0.75")


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Sizes ``m`` and ``n`` of the whole sets of ``a`` and ``b``, and how much they share."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("s"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("t"))
    found = pairs.select("a", "b").join(first, "a").join(second, "b")
    return found.select("a", "b", F.size("s").alias("m"), F.size("t").alias("n"), F.size(F.array_intersect("s", "t")).alias("shared"))


def _enough(shared: str, sizes: str, percent: int):
    """Whether two sets of ``sizes`` together that share so much are similar enough."""
    return F.expr(f"100L * ({shared}) >= {percent}L * ({sizes} - ({shared}))")


def _placed(rows: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the component of each document column, as ``c1``, ``c2``."""
    for n, column in enumerate(columns, 1):
        rows = rows.join(components.toDF(column, f"c{n}"), column, "left").withColumn(f"c{n}", F.coalesce(f"c{n}", column))
    return rows


def _families(one: DataFrame) -> DataFrame:
    """``family`` and ``doc``: documents that share a band key are in one family at least, named by its smallest id."""
    keys = one.select("doc", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc").alias("family"), F.max("doc").alias("last")).filter("family < last").drop("last")
    families = stored(keys.join(shared, "key").select("family", "doc").distinct(), "buckets")
    for _ in range(2):  # a family whose first document is in another one moves there, so that few pairs are in several
        top = families.groupBy("doc").agg(F.min("family").alias("top")).withColumnRenamed("doc", "family")
        families = families.join(top, "family").select(F.col("top").alias("family"), "doc").distinct()
    return stored(families, "families")


def _from_core(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How each member departs from its family's core: the shingles, and their ``weight``.

    A shingle that the member lacks weighs 100, one of its own ``percent``.
    """
    sets = sets.withColumnRenamed("doc_id", "doc")
    members = families.groupBy("family").agg(F.count("*").alias("members"))
    held = families.join(sets, "doc").select("family", F.explode("shingles").alias("shingle")).groupBy("family", "shingle").agg(F.count("*").alias("held"))
    # at most twice as long as the members' sets are on average
    cores = held.join(members, "family").filter("2 * held > members").groupBy("family").agg(F.collect_list("shingle").alias("core"))
    both = families.join(cores, "family", "left").withColumn("core", F.coalesce("core", F.array().cast("array<long>"))).join(sets, "doc")
    both = both.select("family", "doc", F.size("shingles").alias("size"), F.size("core").alias("core"), F.array_except("shingles", "core").alias("own"), F.array_except("core", "shingles").alias("lacks"))
    return both.withColumn("weight", F.expr(f"100L * size(lacks) + {percent}L * size(own)"))


def _differences(members: DataFrame, percent: int) -> DataFrame:
    """The shingles by which documents that are not linked to their hub can meet others of the family.

    Two members with weights v and w are linked only if they share at least
    (v + w - (100 - percent) * core) / (100 + percent) of their differences from
    the core. With a member that is not linked to the hub, which has the smallest
    weight, that is more than none. If two documents share k differences, they
    share one of the first n - k + 1 that each has, in any common order. The
    rarest come first here, so that edits made once and passages that many
    members share bring few documents together. ``at`` is a difference's place.
    """
    least = members.groupBy("family").agg(F.min("weight").alias("least"), F.min(F.when(F.col("outside"), F.col("weight"))).alias("least_outside")).filter("least_outside is not null")
    rows = members.join(least, "family").withColumn("n", F.expr("size(own) + size(lacks)"))
    needed = _needed("weight", "if(outside, least, least_outside)", "core", percent)
    rows = rows.select("family", "doc", "outside", "size", "core", "weight", "n", needed.alias("needed"), F.explode(F.concat("own", "lacks")).alias("shingle"))
    rows = stored(rows, "all-differences")
    found = rows.groupBy("family", "shingle").agg(F.count("*").alias("members"))
    rarest = Window.partitionBy("family", "doc").orderBy("members", "shingle")
    rows = rows.join(found, ["family", "shingle"]).withColumn("at", F.row_number().over(rarest) - 1)
    return rows.filter("members > 1 and at <= n - needed").drop("members", "needed")


def _needed(v: str, w: str, core: str, percent: int):
    """How many differences two members must share at least."""
    return F.expr(f"greatest(1L, ({v} + {w} - {100 - percent}L * {core} + {99 + percent}L) div {100 + percent}L)")


def _with_one_each(differences: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of each document and the first that has the same difference."""
    first = differences.groupBy("family", "shingle").agg(F.min("doc").alias("a"), F.max("doc").alias("last")).filter("a < last")
    pairs = differences.join(first, ["family", "shingle"]).filter("doc <> a").select("a", F.col("doc").alias("b")).distinct()
    return _placed(pairs, components, "a", "b").filter("c1 <> c2").select("a", "b")


def _with_all(differences: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a``, ``b`` that can be linked by their sizes and differences and are in different components."""
    placed = _placed(differences, components, "doc")
    mixed = placed.groupBy("family", "shingle").agg(F.min("c1").alias("low"), F.max("c1").alias("high")).filter("low < high")
    placed = placed.join(mixed.select("family", "shingle"), ["family", "shingle"], "left_semi")
    x, y = placed.filter("outside").alias("x"), placed.alias("y")
    alike = F.expr(f"x.c1 <> y.c1 and 100L * least(x.size, y.size) >= {percent}L * greatest(x.size, y.size)")
    early = _needed("x.weight", "y.weight", "x.core", percent) <= F.expr("least(x.n - x.at, y.n - y.at)")
    pairs = x.join(y, (F.col("x.family") == F.col("y.family")) & (F.col("x.shingle") == F.col("y.shingle")) & alike & early)
    return pairs.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included; ``kept`` marks the row that has this id. A text of fewer than
    five words is one shingle; a null text or one without words has none and
    links with nothing. Rows that repeat an id count as one document. A missing
    id sorts after all others and comes back as null.
    """
    rows = id_and_text(docs, id_column, text_column)
    sketches = stored(rows.mapInArrow(_sketch, "doc_id long, size long, sum long, fold long, bits array<long>, bands array<long>"), "sketches")
    same = ["size", "sum", "fold"]
    one = sketches.filter("size > 0").groupBy(*same).agg(F.min("doc_id").alias("doc"), F.first("bits").alias("bits"), F.first("bands").alias("bands"))
    one = stored(one, "distinct-sets")

    families = _families(one)
    bits = one.select("doc", "bits")
    texts = rows.join(families.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(_shingles, "doc_id long, shingles array<long>").distinct(), "shingle-sets")

    members = stored(_from_core(families, sets, percent), "members")
    hubs = members.groupBy("family").agg(F.min(F.struct("weight", "doc"))["doc"].alias("hub"))
    members = members.join(hubs, "family")
    compared = _overlaps(members.filter("doc <> hub").select(F.col("hub").alias("a"), F.col("doc").alias("b")).distinct(), sets)
    links = compared.filter(_enough("shared", "m + n", percent)).select("a", "b")
    components = connected_components(links).checkpoint()
    members = _placed(members, components, "hub", "doc").withColumn("outside", F.col("c1") != F.col("c2")).drop("c1", "c2")
    differences = stored(_differences(members, percent), "differences")
    for candidates in (_with_one_each, _with_all):
        pairs = candidates(differences, components, percent).join(bits.toDF("a", "x"), "a").join(bits.toDF("b", "y"), "b")
        pairs = pairs.filter(_estimate("x", "y") >= percent / 100 - SLACK)
        found = _overlaps(pairs, sets).filter(_enough("shared", "m + n", percent)).select("a", "b").checkpoint()
        if not found.isEmpty():
            components = connected_components(components.toDF("a", "b").union(found)).checkpoint()

    place = one.select(*same, "doc").join(components, one["doc"] == components["node"], "left").select(*same, F.coalesce("component", "doc").alias("component"))
    return sketches.select("doc_id", *same).join(place, same, "left").select(
        public_id().alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce(public_id("component"), public_id()).alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document of the corpus."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
