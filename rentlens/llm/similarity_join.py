"""Documents that share most of their word sequences, by an exact join over a prefix tree.

A document is the set of its distinct runs of four words. Two are linked if the
shared part of both sets is at least the wanted share of all that they hold.
No link is left to chance:

1. All runs have one global order, rare ones first, by how often runs of the same
   hash bucket occur in the corpus. Similar sets must share some of their first
   runs in that order, and the more the longer they are. Documents that share
   too few of theirs with any other are left out; the others meet by those runs.
   The document with the smallest id among those that meet is the hub of a family.
2. A family is joined in a tree that stores its sets from common runs to rare
   ones, so that similar sets share a long path. All documents to be compared
   walk down together; what they share with a path is counted once for all sets
   below it. A document leaves a branch when even all that remains of the sets
   there could not make it similar enough, or when it is already connected with
   all of them.
3. Large families are joined in blocks that all hold the hub. Documents that it
   does not connect with the others are then compared with the other blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.components import connected_components
from rentlens.llm.tables import id_and_text, public_id, read_table, slices, stored, utf8
from rentlens.llm.words import NOT_BLANK, find_words, hash_runs, hash_words, mix

WORDS = 4
#: Buckets whose sizes give the global order; a fixed table, whatever the input.
BUCKETS = 1 << 22
#: Bytes of the table that travel together when the tasks' counts are summed.
SEGMENT = 1 << 14
#: Word sequences that one block of a family holds, a longer document aside.
BLOCK = 1 << 20
#: Of a set's runs, how many percent it must at least share with a similar one among its first.
SHARED_FIRST = 3
#: Documents that walk down a tree together.
WALKERS = 256
#: Bits of the table that tells most documents without a family; a fixed table, whatever the input.
MARKS = 1 << 26


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the word sequences of each text."""
    data, offsets = utf8(batch["text"])
    for low, high in slices(offsets):
        starts, ends = find_words(data, offsets[low : high + 1], NOT_BLANK)
        words = hash_words(data, starts, ends)
        runs = hash_runs(words, WORDS)
        cuts = np.searchsorted(starts, offsets[low : high + 1]).tolist()
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b - a >= WORDS:
                yield np.unique(runs[a : b - WORDS + 1])
            else:
                yield hash_runs(words[a:b], b - a) if b > a else runs[:0]


def _bucket(runs: np.ndarray) -> np.ndarray:
    return (runs & np.uint64(BUCKETS - 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        runs = [_bucket(x) for x in _sets(batch)]
        if runs:
            counts += np.bincount(np.concatenate(runs), minlength=BUCKETS)
    for k in range(0, BUCKETS, SEGMENT):
        part = counts[k : k + SEGMENT]
        if part.any():
            yield pa.RecordBatch.from_pylist([{"segment": k, "counts": zlib.compress(part.tobytes(), 1)}])


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the counts of each segment; the rows of one follow each other."""
    segment, counts = None, None
    row = lambda: pa.RecordBatch.from_pylist([{"segment": segment, "counts": zlib.compress(counts.tobytes(), 1)}])
    for batch in batches:
        for k, packed in zip(batch["segment"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            part = np.frombuffer(zlib.decompress(packed), np.int64)
            if k == segment:
                counts = counts + part
            else:
                if segment is not None:
                    yield row()
                segment, counts = k, part
    if segment is not None:
        yield row()


def _frequencies(rows: DataFrame) -> np.ndarray:
    """How many runs of the corpus fall into each bucket."""
    kind = "segment long, counts binary"
    summed = rows.select("text").mapInArrow(_count, kind).repartition("segment").sortWithinPartitions("segment").mapInArrow(_sum, kind)
    counts = np.zeros(BUCKETS, np.int64)
    for row in summed.collect():  # BUCKETS numbers at most
        counts[row["segment"] : row["segment"] + SEGMENT] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    return counts.astype(np.float32)  # only their order matters


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays).view(np.int64))


def _sketch(counts, percent: int):
    """Size and checksums of each set, and its first runs in the global order.

    These are all but as many as a similar set must share, and ``SHARED_FIRST``
    percent and one more. Two similar sets share that many of their first runs.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = counts.value
        for batch in batches:
            sizes, sums, folds, firsts = [], [], [], []
            for runs in _sets(batch):
                n = len(runs)
                sizes.append(n)
                sums.append(np.add.reduce(mix(runs + np.uint64(1)), dtype=np.uint64))
                folds.append(np.bitwise_xor.reduce(runs, initial=np.uint64(0)))
                few = n - (percent * n + 99) // 100 + 1 + SHARED_FIRST * n // 100 if n else 0
                firsts.append(runs[np.argsort(frequency[_bucket(runs)], kind="stable")[:few]])
            if sizes:
                columns = [batch["doc_id"], pa.array(sizes, pa.int64()), np.array(sums, np.uint64).view(np.int64), np.array(folds, np.uint64).view(np.int64), _lists(firsts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "sum", "fold", "firsts"])

    return sketch


def _texts_of(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is among the members, and a few others.

    They are picked where they are read, so that the other texts needn't be
    shuffled to find out that they have no family.
    """
    mark = F.expr(f"1 + pmod(xxhash64(doc_id), {MARKS})")
    found = members.select(mark.alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    table = np.zeros(MARKS // 8, np.uint8)
    for row in found.collect():  # MARKS bits at most
        part = np.frombuffer(row["bits"], np.uint8)
        table[(row["part"] - 1) * len(part) :][: len(part)] = part
    marked = rows.sparkSession.sparkContext.broadcast(table)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["mark"].to_numpy() - 1
            yield batch.select(["doc_id", "text"]).filter(pa.array((marked.value[at >> 3] >> (at & 7)) & 1 == 1))

    return rows.select("doc_id", "text", mark.alias("mark")).mapInArrow(pick, "doc_id long, text string")


class Tree:
    """Sets of whole numbers, each from one end of a common order to the other, as a prefix tree.

    Sets are sorted, so that those below a node are neighbours; a node is a range
    of them and the length of the path that they share.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.sizes = sizes[self.order]
        self.lengths = np.array([len(x) for x in self.sets])
        self.starts = np.cumsum(np.r_[0, self.lengths])
        self.flat = np.concatenate([*self.sets, np.zeros(1, np.int64)])

    def _shared(self, low: int, high: int, depth: int) -> int:
        """Length of the path that the sets from ``low`` to ``high`` share."""
        a, b = self.sets[low][depth:], self.sets[high - 1][depth:]
        n = min(len(a), len(b))
        unequal = a[:n] != b[:n]
        return depth + (int(unequal.argmax()) if unequal.any() else n)

    def _children(self, low: int, high: int, depth: int) -> list[tuple[int, int]]:
        """Ranges of the sets that go on with the same number behind ``depth``."""
        following = self.flat[self.starts[low:high] + depth]
        cuts = np.flatnonzero(following[1:] != following[:-1]) + low + 1
        return list(zip([low, *cuts.tolist()], [*cuts.tolist(), high], strict=True))

    def links(self, walkers: list[np.ndarray], sizes: np.ndarray, groups: np.ndarray, own: np.ndarray, percent: int, numbers: int) -> Iterator[tuple[int, int]]:
        """Pairs of a walker and a set that are similar enough and not in one group yet.

        ``groups`` are those of the walkers, ``own`` those of the sets, in the
        order given to the tree; both are kept up as links are found.
        """
        own = own[self.order]
        for first in range(0, len(walkers), WALKERS):
            team = walkers[first : first + WALKERS]
            size, group = sizes[first : first + WALKERS], groups[first : first + WALKERS]
            holds = np.zeros((len(team), numbers), bool)
            for row, x in enumerate(team):
                holds[row, x] = True
            keys = np.concatenate([np.sort(x) + row * numbers for row, x in enumerate(team)])
            begins = np.cumsum([0, *map(len, team)])
            waiting = [(0, len(self.sets), 0, np.arange(len(team)), np.zeros(len(team), np.int64))]
            while waiting:
                low, high, depth, rows, shared = waiting.pop()
                one = own[low:high]
                if (one == one[0]).all():
                    apart = group[rows] != one[0]
                    rows, shared = rows[apart], shared[apart]
                if not len(rows):
                    continue
                until = self._shared(low, high, depth)
                if until > depth:
                    step = self.sets[low][depth:until]
                    shared = shared + holds[np.ix_(rows, step)].sum(axis=1)
                # a walker's numbers behind the path's last one are all that later nodes can match
                last = int(self.sets[low][until - 1]) if until else -1
                ahead = begins[rows + 1] - np.searchsorted(keys, rows * numbers + last, "right")
                reach = shared + np.minimum(ahead, int(self.lengths[low:high].max()) - until)
                possible = (100 + percent) * reach >= percent * (size[rows] + int(self.sizes[low:high].min()))
                rows, shared = rows[possible], shared[possible]
                if not len(rows):
                    continue
                while low < high and self.lengths[low] == until:  # the shortest come first
                    similar = (100 + percent) * shared >= percent * (size[rows] + self.sizes[low])
                    for row in rows[similar].tolist():
                        a, b = int(group[row]), int(own[low])
                        if a != b:
                            yield first + row, self.order[low]
                            groups[groups == max(a, b)] = min(a, b)
                            own[own == max(a, b)] = min(a, b)
                    low += 1
                if low < high:
                    waiting += [(*child, until, rows, shared) for child in self._children(low, high, until)]


def _join_block(frequency: np.ndarray, percent: int, docs: list[int], groups: np.ndarray, walks: np.ndarray, stands: np.ndarray, runs: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links of documents that walk with those that stand in the tree."""
    sizes = np.array([len(x) for x in runs])
    known, places, times = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    several = np.flatnonzero(times > 1)  # what one set alone holds can't be shared
    rank = np.full(len(known), -1)
    rank[several[np.argsort(-frequency[_bucket(known[several])], kind="stable")]] = np.arange(len(several))
    sets = [np.sort(x[x >= 0]) for x in np.split(rank[places], np.cumsum(sizes)[:-1])]
    tree = Tree([sets[i] for i in stands], sizes[stands])
    found = tree.links([sets[i] for i in walks], sizes[walks], groups[walks], groups[stands], percent, len(several))
    return [(docs[walks[a]], docs[stands[b]]) for a, b in found]


def _join(counts, percent: int):
    """Links within each block; its rows follow each other."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []

        def links() -> pa.RecordBatch:
            docs, groups, walks, stands, runs = zip(*rows, strict=True)
            walks, stands = np.flatnonzero(walks), np.flatnonzero(stands)
            found = _join_block(counts.value, percent, docs, np.array(groups), walks, stands, runs) if len(walks) and len(stands) else []
            a, b = zip(*found, strict=True) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            blocks = zip(*(batch[c].to_pylist() for c in ("hub", "i", "j")), strict=True)
            rest = zip(*(batch[c].to_pylist() for c in ("doc", "group", "walks", "stands")), strict=True)
            for own, values, runs in zip(blocks, rest, _sets(batch), strict=True):
                if own != block and rows:
                    yield links()
                    rows = []
                block = own
                rows.append((*values, runs))
        if rows:
            yield links()

    return join


def _families(one: DataFrame, percent: int) -> DataFrame:
    """``hub``, ``doc``, ``size`` and number of ``blocks``: documents that may be similar are in one family at least."""
    keys = one.select("doc", F.explode("firsts").alias("run"))
    shared = keys.groupBy("run").count().filter("count > 1").select("run")
    counts = keys.join(shared, "run").groupBy("doc").agg(F.count("*").alias("n"))
    # a similar set may be that much smaller, and have to share fewer
    enough = F.expr(f"n > {SHARED_FIRST} * (({percent} * size + 99) div 100) div 100")
    near = stored(counts.join(one.select("doc", "size"), "doc").filter(enough).select("doc").distinct(), "near-documents")

    keys = one.join(near, "doc", "left_semi").select("doc", "size", F.explode("firsts").alias("run"))
    meets = keys.groupBy("run").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).filter("hub < last").drop("last")
    families = stored(keys.join(meets, "run").groupBy("hub", "doc").agg(F.max("size").alias("size")), "stars")
    top = families.groupBy("doc").agg(F.min("hub").alias("top"))
    # a family whose hub belongs to another one moves there as a whole, so that few pairs meet twice
    families = families.join(top.withColumnRenamed("doc", "hub"), "hub").groupBy(F.col("top").alias("hub"), "doc").agg(F.max("size").alias("size"))
    families = stored(families, "families")
    blocks = families.groupBy("hub").agg(F.expr(f"1 + sum(size) div {BLOCK}").alias("blocks"))
    return stored(families.join(blocks, "hub"), "family-blocks")


def similar_documents(docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    A text of fewer than four words is one sequence; a null text or one without
    words has none and links with nothing. A-Z count as a-z. A missing id sorts
    after all others and comes back as null. Rows that repeat an id are judged by
    their own texts, and a link to one of them leads to all of that id.
    """
    rows = id_and_text(docs, id_column, text_column)
    counts = docs.sparkSession.sparkContext.broadcast(_frequencies(rows))
    sketches = stored(rows.mapInArrow(_sketch(counts, percent), "doc_id long, size long, sum long, fold long, firsts array<long>"), "run-sketches")
    same = ["size", "sum", "fold"]
    one = stored(sketches.filter("size > 0").groupBy(*same).agg(F.min("doc_id").alias("doc"), F.first("firsts").alias("firsts")), "distinct-sets")
    families = _families(one, percent)

    def links(members: DataFrame) -> DataFrame:
        # Stored, the members have a known size: while they are few, texts needn't move to meet them.
        members = stored(members.withColumnRenamed("doc", "doc_id"), "block-members")
        given = _texts_of(rows, members).join(members, "doc_id").select("text", "hub", "i", "j", F.col("doc_id").alias("doc"), "group", "walks", "stands")
        return given.repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j").mapInArrow(_join(counts, percent), "a long, b long")

    own_block = F.when(F.col("doc") == F.col("hub"), F.expr("sequence(0L, blocks - 1)")).otherwise(F.array(F.expr("pmod(xxhash64(doc), blocks)")))
    first = families.withColumn("i", F.explode(own_block)).select("hub", "i", F.col("i").alias("j"), "doc", F.col("doc").alias("group"), F.lit(True).alias("walks"), F.lit(True).alias("stands"))
    components = connected_components(links(first)).checkpoint()

    groups = components.toDF("doc", "group")
    large = families.filter("blocks > 1").join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    large = large.join(groups.toDF("hub", "hub_group"), "hub", "left").withColumn("apart", F.col("group") != F.coalesce("hub_group", "hub"))
    large = stored(large, "large-families")
    apart = large.filter("apart").groupBy("hub").agg(F.expr(f"1 + sum(size) div {BLOCK}").alias("teams"))
    if not apart.isEmpty():
        large = large.join(apart, "hub")
        walk = large.filter("apart").select("hub", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("i"), F.expr("pmod(xxhash64(doc), teams)").alias("j"), "doc", "group", F.lit(True).alias("walks"), F.lit(False).alias("stands"))
        stand = large.select("hub", F.expr("pmod(xxhash64(doc), blocks)").alias("i"), F.explode(F.expr("sequence(0L, teams - 1)")).alias("j"), "doc", "group", F.lit(False).alias("walks"), F.lit(True).alias("stands"))
        components = connected_components(components.toDF("a", "b").union(links(walk.union(stand)))).checkpoint()

    place = one.select(*same, "doc").join(components, one["doc"] == components["node"], "left").select(*same, F.coalesce("component", "doc").alias("component"))
    return sketches.select("doc_id", *same).join(place, same, "left").select(
        public_id().alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce(public_id("component"), public_id()).alias("component_id")
    )


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of similar documents for every document of the corpus."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
