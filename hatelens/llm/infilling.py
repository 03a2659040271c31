"""Fill-in-middle training texts: the middle of a document is moved behind its suffix.

Texts are cut between units, a unit being a word with the white space before it, or the white space
at the end. Every character belongs to a class, and a wavelet matrix over the classes of many texts
counts the unit ends before any position. Bisection on these counts finds the cuts of all the texts
at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.llm.common import id_and_text, read_corpus_table, slices
from hatelens.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Character classes. A unit ends with a character of the last two.
SPACE, INNER, WORD_END, TEXT_END_SPACE = range(4)
UNIT_ENDS = (WORD_END, TEXT_END_SPACE)

#: Characters of texts that are searched together, a bound on memory for batches of long texts.
MOST_CHARS = 4_000_000

RESULT = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("output", pa.string())])


def character_classes(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of each character of texts written one after the other; ``ends`` are their ends."""
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    before_break = np.append(space[1:], True)
    last = ends[np.diff(ends, prepend=0) > 0] - 1
    before_break[last] = True
    classes = np.where(space, SPACE, np.where(before_break, WORD_END, INNER)).astype(np.uint8)
    classes[last] = np.where(space[last], TEXT_END_SPACE, WORD_END)
    return classes


class UnitIndex:
    """Counts and finds units in several texts."""

    def __init__(self, texts: list[str]):
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        self.ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        self.matrix = WaveletMatrix(character_classes(codes, self.ends), depth=2)
        self.before = self._unit_ends(self.starts)
        self.units = self._unit_ends(self.ends) - self.before

    def _unit_ends(self, positions: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(kind, positions) for kind in UNIT_ENDS)

    def cuts(self, units: np.ndarray) -> np.ndarray:
        """For each text, the characters that its first ``units`` units take."""
        low, high, wanted = self.starts.copy(), self.ends.copy(), self.before + units
        while (low < high).any():  # the first position with enough unit ends before it
            middle = (low + high) // 2
            enough = self._unit_ends(middle) >= wanted
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return low - self.starts


def draws(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four numbers of 32 bits that depend on nothing but the document's id and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def rearranged(text: str, form: str, first: int, second: int) -> str:
    """The training text of a document cut after ``first`` and ``second`` characters."""
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == "plain":
        return text
    if form == "psm":
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"


def _transformed(ids: list[int | None], texts: list[str], percent: int, spm_percent: int, seed: int) -> list[tuple]:
    index = UnitIndex(texts)
    drawn = [draws(doc_id, seed) for doc_id in ids]
    picks = np.sort(np.array([d[:2] for d in drawn], np.int64) % (index.units + 1)[:, None], axis=1)
    rows = []
    for doc_id, text, n, first, second, (_, _, a, b) in zip(
            ids, texts, index.units.tolist(), index.cuts(picks[:, 0]).tolist(), index.cuts(picks[:, 1]).tolist(), drawn):
        if not text or a % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            rows.append((doc_id, n, "plain", None, None, text))
        else:
            form = "spm" if b % 100 < spm_percent else "psm"
            rows.append((doc_id, n, form, first, second - first, rearranged(text, form, first, second)))
    return rows


def fill_in_middle(docs: DataFrame, percent: int = 50, spm_percent: int = 80, seed: int = 42) -> DataFrame:
    """Rearrange ``percent`` of the documents (doc_id, text) for fill-in-middle training.

    Returns one row per input row: doc_id, n (units of the text), form, prefix_chars and
    middle_chars (code points), and output. ``spm_percent`` of the rearranged texts start with the
    suffix (form spm), the others with the prefix (psm). Texts that are null, empty or hold one of the
    marks stay as they are (plain, no lengths). Choices and cuts depend on the id and the seed alone:
    repeated rows give equal rows, and rows without an id are all drawn alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, texts, size = [], [], 0
            rows = []
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = value.as_py() or ""
                if texts and size + len(text) > MOST_CHARS:
                    rows += _transformed(ids, texts, percent, spm_percent, seed)
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
            if texts:
                rows += _transformed(ids, texts, percent, spm_percent, seed)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows), RESULT)], schema=RESULT)

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The document that a training text was made from."""
    def part(after: str, before: str) -> Column:
        return F.substring_index(F.substring_index(output, before, 1), after, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX))).otherwise(output))


def rearrange_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the fill-in-middle texts of the whole documents table, and of the documents restored from them."""
    made = fill_in_middle(read_corpus_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
