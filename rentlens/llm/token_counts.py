"""Token counts of a unigram vocabulary, without building the tokens.

The best segmentation of a text is the one with the highest sum of scores. An
Aho-Corasick automaton lists the vocabulary entries that end at each character;
dynamic programming carries only the best score and its number of pieces. Of
equal scores the one whose last piece is longest wins, as in the tokenizer.

A vocabulary made for byte-pair encoding is read as a unigram one too: its merge
ranks serve as scores. The counts are then those of a unigram tokenizer with
these entries, mostly higher than those of the vocabulary's own tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from rentlens.llm.tables import id_and_text, public_id, read_table

SPACE = "▁"
#: How far below the lowest score a character scores that no entry covers.
UNKNOWN = 10.0
#: Counts of distinct words that a worker remembers before it starts anew.
REMEMBERED = 500_000


class Counter:
    """Counts pieces of texts; knows each distinct word's count after its first."""

    def __init__(self, pieces: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN
        # No entry goes on after a word's end, so words can be counted one by one.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s:.+)")
        self.known: dict[str, int] = {}

    def best(self, text: str) -> int:
        """Pieces of the best segmentation; an uncovered character counts as its bytes."""
        scores, counts = [0.0] + [float("-inf")] * len(text), [0] * (len(text) + 1)
        covered = 0  # end of the text whose uncovered characters are settled

        def settle(until: int, single: bool) -> None:
            if not single and scores[until - 1] + self.unknown > scores[until]:
                scores[until] = scores[until - 1] + self.unknown
                counts[until] = counts[until - 1] + len(text[until - 1].encode())

        single = False
        for end, (length, score) in self.automaton.iter(text):
            while covered < end:  # matches come by end; longer ones first
                covered += 1
                settle(covered, single)
                single = False
            single |= length == 1
            start = end + 1 - length
            if scores[start] + score > scores[end + 1]:
                scores[end + 1], counts[end + 1] = scores[start] + score, counts[start] + 1
        while covered < len(text):
            covered += 1
            settle(covered, single)
            single = False
        return counts[-1]

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            count = known.get(word)
            if count is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                count = self.best(word)
                if len(word) < 100:
                    known[word] = count
            total += count
        return total


def vocabulary(model_file: str) -> dict[str, float]:
    """The ordinary entries of a vocabulary file with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ordinary = (i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in ordinary}


@lru_cache(maxsize=1)
def counter(model_file: str) -> Counter:
    return Counter(vocabulary(model_file))


def count_tokens(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``n_chars`` of every row of ``docs``; a null or empty text has none."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model_file)
        for batch in batches:
            texts = [x.as_py() for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(count, texts), pa.int64()), pa.array(map(len, texts), pa.int64())], ["doc_id", "n_tokens", "n_chars"])

    return id_and_text(docs, id_column, text_column).mapInArrow(counts, "doc_id long, n_tokens long, n_chars long").withColumn("doc_id", public_id())


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Unigram token count of every document of the corpus."""
    return count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
