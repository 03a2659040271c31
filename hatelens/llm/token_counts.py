"""Token counts of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary entries that end at each character of a word. A
forward pass carries the best score up to there and its number of pieces; among equal scores the
longest last piece wins, as in the tokenizer itself.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from hatelens.llm.common import id_and_text, read_corpus_table, slices

SPACE = "▁"

#: Taken off the lowest score of the vocabulary for a character that no entry covers.
UNKNOWN_PENALTY = 10.0

#: Words whose counts a Python worker remembers before it starts anew, and their greatest length (at most 100 MB).
MOST_REMEMBERED, LONGEST_REMEMBERED = 400_000, 32


class PieceCounter:
    """Counts pieces for a vocabulary of (piece, score); uncovered characters count as their UTF-8 bytes."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        if vocabulary:
            self.pieces.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.counts: dict[str, int] = {}

    def word_pieces(self, word: str) -> int:
        """Pieces of the best segmentation of a word that already has its space mark."""
        best, count = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        ends = iter(self.pieces.iter(word)) if len(self.pieces) else iter(())
        following = next(ends, None)
        for end in range(1, len(word) + 1):
            top, pieces, single = None, 0, False
            while following and following[0] == end - 1:
                length, score = following[1]
                total = best[end - length] + score
                if top is None or total > top:
                    top, pieces = total, count[end - length] + 1
                single |= length == 1
                following = next(ends, None)
            if not single:
                total = best[end - 1] + self.unknown
                if top is None or total > top:
                    top, pieces = total, count[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
            best[end], count[end] = top, pieces
        return count[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text: each space starts a word, and so does the text itself."""
        if not text:
            return 0
        words = text.removeprefix(" ").split(" ")
        found = list(map(self.counts.get, words))
        if None in found:
            if len(self.counts) > MOST_REMEMBERED:
                self.counts.clear()
            for i, count in enumerate(found):
                if count is None:
                    found[i] = self._new_count(words[i])
        return sum(found)

    def _new_count(self, word: str) -> int:
        if len(word) > LONGEST_REMEMBERED:
            return self.word_pieces(SPACE + word)
        if word not in self.counts:
            self.counts[word] = self.word_pieces(SPACE + word)
        return self.counts[word]


@functools.lru_cache(maxsize=1)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """Count the tokens of each document (doc_id, text).

    Returns one row per input row: doc_id, n_chars and n_tokens. Null and empty texts have none.
    Repeated rows and rows without an id are counted like any other.
    """
    entries = tuple(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(entries)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(text or "") for text in texts], pa.int64()),
                pa.array([counter.count(text) for text in texts], pa.int64())], ["doc_id", "n_chars", "n_tokens"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_chars long, n_tokens long")


def read_vocabulary(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> list[tuple[str, float]]:
    """Pieces and scores of a vocabulary file; control and byte entries are left out."""
    model = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


def count_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the whole documents table."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), read_vocabulary())
