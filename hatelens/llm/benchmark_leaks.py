"""Search for benchmark items in documents, with room for edits.

An item of n characters may differ by an error budget of n / 20 edits. Cut into one piece more
than that budget, at least one piece must occur unchanged in any such copy (pigeonhole), so an
Aho-Corasick automaton over all pieces finds every candidate in one pass over the text. Myers'
bit-parallel edit distance then decides on the window around each hit. Short items must occur
unchanged and as whole words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.llm.common import id_and_text, read_corpus_table

#: Characters of an item for each edit that a copy may have.
CHARS_PER_EDIT = 20

#: Shorter items may not differ at all: with edits, they would match other phrases.
LEAST_CHARS_WITH_EDITS = 40

#: Two letters or digits inside one word. Scripts written without spaces have no such borders.
INSIDE_WORD = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]{2}")

#: Characters of benchmark text that one automaton holds; a larger benchmark is searched in blocks of this size.
BLOCK_CHARS = 8_000_000

LEAKS_DDL = "array<struct<item_id: bigint, edits: int, item_chars: int>>"


def plain(text: str | None) -> str:
    """Text in lower case with each run of white space as one space."""
    return " ".join((text or "").lower().split())


def edit_budget(item: str) -> int:
    return len(item) // CHARS_PER_EDIT if len(item) >= LEAST_CHARS_WITH_EDITS else 0


def is_whole(text: str, start: int, end: int) -> bool:
    """Whether text[start:end] neither starts nor ends inside a word."""
    return not any(INSIDE_WORD.fullmatch(text, max(0, at - 1), at + 1) for at in (start, end))


def least_edits(pattern: str, text: str) -> int:
    """Smallest edit distance between ``pattern`` and any part of ``text`` (Myers, one big integer a column)."""
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    every, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, edits = every, 0, len(pattern)
    best = edits
    for char in text:
        match = masks.get(char, 0) | down
        level = (((match & up) + up) ^ up) | match
        right_up = down | (every & ~(level | up))
        right_down = up & level
        if right_up & last:
            edits += 1
        elif right_down & last:
            edits -= 1
            best = min(best, edits)
        right_up <<= 1
        up = (right_down << 1 | ~(level | right_up)) & every
        down = right_up & level & every
    return best


class LeakFinder:
    """Finds the items (item_id, text) of one block of a benchmark in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item_id, text) for item_id, text in items if text]
        places = defaultdict(list)
        for number, (_, text) in enumerate(self.items):
            pieces = edit_budget(text) + 1
            borders = [len(text) * i // pieces for i in range(pieces + 1)]
            for start, end in zip(borders, borders[1:]):
                places[text[start:end]].append((number, start))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        if places:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item_id, edits, item_chars) of each item that the text holds, by item."""
        text = plain(text)
        starts = defaultdict(list)
        for end, (length, where) in self.pieces.iter(text) if self.items else ():
            for number, start in where:
                if edit_budget(self.items[number][1]):
                    starts[number].append(end + 1 - length - start)
                elif number not in starts and is_whole(text, end + 1 - length, end + 1):
                    starts[number] = []
        found = []
        for number, candidates in starts.items():
            item_id, item = self.items[number]
            budget = edit_budget(item)
            best, done = budget + 1 if budget else 0, -1
            for start in sorted(candidates):
                if start - budget < done and start + len(item) + budget <= done:
                    continue
                done = start + len(item) + 2 * budget
                window = text[max(0, start - budget):done]
                best = min(best, 0 if item in window else least_edits(item, window))
            if best <= budget:
                found.append((item_id, best, len(item)))
        return sorted(found, key=lambda leak: (leak[0] is None, leak))


def _finder(items: list[tuple[int, str]]):
    @F.pandas_udf(LEAKS_DDL)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = LeakFinder(items)
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "edits", "item_chars"), leak)) for leak in finder.find(text)]
                             for text in texts])
    return leaks


def leaked_items(text: Column, benchmark: DataFrame) -> Column:
    """The benchmark's items (item_id, text) that a text holds, as an array of item_id, edits and item_chars.

    Case and white space don't count. Items under 40 characters match only unchanged and as whole
    words, empty and null ones not at all; items that repeat are reported each. Null and empty texts
    hold nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(_finder([(row.item_id, plain(row.text)) for row in rows])(text))
    return found[0] if blocks == 1 else F.concat(*found)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, edits, item_chars.

    Clean documents have no row. Rows that repeat a document repeat its answer.
    """
    leaks = id_and_text(docs).select("doc_id", leaked_items(F.col("text"), benchmark).alias("leaks"))
    return leaks.select("doc_id", F.explode_outer("leaks").alias("leak")).where("leak IS NOT NULL").select("doc_id", "leak.*")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items found in the whole documents table."""
    return find_leaks(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item, all columns kept."""
    return docs.where(F.size(leaked_items(docs["text"].cast("string"), benchmark)) == 0)
