"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text; the table of log
probabilities (one row for each hash value, one column for each language) has
a fixed size and goes to all executors. Scoring adds up table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.tables import id_and_text, public_id, read_table, slices, utf8

GRAMS = (2, 3)
BITS = 15
#: Row of n-grams without a letter; it tells nothing.
SILENT = 1 << BITS
UNDETERMINED = "und"
_STEP = 1 << 19


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # log probabilities, hash value by language
    prior: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash values of the n-grams that begin at each character, and the text of each, a block at a time."""
    codes = [np.frombuffer(f" {x.lower()} ".encode("utf-32-le"), np.uint32) for x in texts]
    ends = np.cumsum([len(c) for c in codes])
    flat = np.concatenate(codes)
    for low in range(0, len(flat), _STEP):
        part = flat[low : low + _STEP + max(GRAMS) - 1]
        part = np.where(_letters()[part], part, np.uint32(32))
        owner = np.searchsorted(ends, np.arange(low, low + len(part)), "right")
        for n in GRAMS:
            size = min(_STEP, len(part) - n + 1)
            if size < 1:
                continue
            value, letters = np.full(size, n, np.uint32), np.zeros(size, bool)
            for k in range(n):
                value = (value + part[k : k + size]) * np.uint32(0x9E3779B1)
                value ^= value >> np.uint32(15)
                letters |= part[k : k + size] != 32
            whole = letters & (owner[:size] == owner[n - 1 : n - 1 + size])
            yield np.where(whole, value >> np.uint32(32 - BITS), np.uint32(SILENT)), owner[:size]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    rows: dict[str, int] = {}
    for batch in batches:
        _, offsets = utf8(batch["text"])
        languages = np.array(batch["lang"].to_pylist(), object)
        for low, high in slices(offsets, 1 << 20):
            for language in set(languages[low:high]):
                texts = [batch["text"][i].as_py() for i in range(low, high) if languages[i] == language]
                total = counts.setdefault(language, np.zeros(SILENT + 1, np.int64))
                rows[language] = rows.get(language, 0) + len(texts)
                for values, _ in _grams(texts):
                    total += np.bincount(values, minlength=SILENT + 1)
    for language, total in counts.items():
        total[SILENT] = rows[language]  # here: the number of texts
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), found, total[found]], ["lang", "gram", "n"])


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """A model from all rows of ``docs`` that have a text and a language.

    Tasks count before anything is shuffled; the driver gets at most one number
    for each language and hash value.
    """
    labelled = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    counts = labelled.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((SILENT + 1, len(languages)))
    table[counts["gram"].to_numpy(), np.searchsorted(languages, counts["lang"].to_pylist()) if languages else []] = counts["n"].to_numpy()
    texts, table = table[SILENT].copy(), table[:SILENT] + 0.5
    logs = np.zeros((SILENT + 1, len(languages)), np.float32)
    logs[:SILENT] = np.log(table / table.sum(axis=0))
    return LanguageModel(languages, logs, np.log(texts / max(1, texts.sum())))


def classify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its posterior probability) of every row.

    Only the text is read. A null text or one without a letter is ``und`` with
    score 0, as is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            _, offsets = utf8(batch["text"])
            names, scores = [], []
            for low, high in slices(offsets, 1 << 20):
                texts = [batch["text"][i].as_py() for i in range(low, high)]
                if not model.languages:
                    names += [UNDETERMINED] * len(texts)
                    scores += [0.0] * len(texts)
                    continue
                total = np.tile(model.prior, (len(texts), 1))
                for values, owner in _grams(texts):
                    first = np.flatnonzero(np.diff(owner, prepend=-1))
                    for k in range(len(model.languages)):
                        total[owner[first], k] += np.add.reduceat(model.table[:, k][values], first, dtype=np.float64)
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                odds /= odds.sum(axis=1, keepdims=True)
                for text, best, row in zip(texts, odds.argmax(axis=1), odds, strict=True):
                    letter = any(map(str.isalpha, text))
                    names.append(model.languages[best] if letter else UNDETERMINED)
                    scores.append(float(row[best]) if letter else 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return id_and_text(docs, id_column, text_column).mapInArrow(predict, "doc_id long, lang_pred string, score double").withColumn("doc_id", public_id())


def _held_out(column: str):
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by a hash of the id, is never trained on."""
    docs = read_table(spark, tables_dir, "documents")
    found = classify(docs, train(docs.filter(~_held_out("doc_id"))))
    return found.select("doc_id", _held_out("doc_id").alias("held_out"), "lang_pred", "score")
