"""Packing of tokenised documents into training windows of equal size.

Each document is cut into whole windows and a rest. The rests are dealt out by hash and packed a
thousand at a time by multiway differencing (Karmarkar-Karp): the two partial partitions with the
largest imbalance are merged so that the fullest windows of one meet the emptiest of the other.
The number of windows rises with the tokens, so that all fit; what a window then has above its
capacity is cut off and fills the gaps of others.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.llm.common import id_and_text, read_corpus_table, slices
from hatelens.llm.word_tokens import word_ids

#: Rests that are packed together.
GROUP = 1024

CUT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                 ("doc_tokens", pa.int64()), ("ids", pa.binary())])
PLACED = pa.schema([*list(CUT)[:5], ("sequence_id", pa.int64()), ("offset", pa.int64())])
PLACED_DDL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def balanced_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items into ``windows`` lists of nearly equal total size; returns the items' positions."""
    # A partial partition lists its non-empty windows as (total, items), the fullest first.
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, first, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        meet = max(0, len(a) + len(b) - windows)
        b = b[::-1]
        merged = a[:len(a) - meet] + b[meet:]
        merged += [(x + y, i + j) for (x, i), (y, j) in zip(a[len(a) - meet:], b[:meet])]
        merged.sort(key=lambda window: -window[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], first, merged))
    return [items for _, items in heap[0][2]] if heap else []


def fitted_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (item, start, length) that hold each item whole or in pieces, none above ``capacity``."""
    windows, cut_off = [], []
    for items in balanced_windows(sizes, -(-sum(sizes) // capacity)):
        over = sum(sizes[i] for i in items) - capacity
        window = []
        for i in sorted(items, key=lambda i: -sizes[i]):
            cut = min(max(over, 0), sizes[i])
            over -= cut
            if cut:
                cut_off.append((i, sizes[i] - cut, cut))
            if cut < sizes[i]:
                window.append((i, 0, sizes[i] - cut))
        windows.append(window)
    for window in windows:
        free = capacity - sum(length for _, _, length in window)
        while free and cut_off:
            i, start, length = cut_off.pop()
            window.append((i, start, min(length, free)))
            if length > free:
                cut_off.append((i, start + free, length - free))
            free -= min(length, free)
    if cut_off:
        windows.append(cut_off)
    return windows


def _cut(tokenizer_json: str, capacity: int, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_json)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.encode(text.as_py() or "") + end
                tokens = len(ids) // 4
                for start in range(0, tokens, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    whole = len(piece) == 4 * capacity
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), tokens, None if whole else piece))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows), CUT)] if rows
                else [pa.array([], field.type) for field in CUT], schema=CUT)
    return run


def _place(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []

        def packed(rests: list[tuple]) -> Iterator[tuple]:
            nonlocal sequence
            for window in fitted_windows([rest[2] for rest in rests], capacity):
                offset = 0
                for i, start, length in window:
                    doc_id, first, _, _, tokens, ids = rests[i]
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    yield doc_id, first + start, length, crc, tokens, sequence, offset
                    offset += length
                sequence += 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows), PLACED)], schema=PLACED)

        for batch in batches:
            rows = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[5] is None:
                    rows.append((*row[:5], sequence, 0))
                    sequence += 1
                    continue
                waiting.append(row)
                if len(waiting) == GROUP:
                    rows += packed(waiting)
                    waiting = []
            if rows:
                yield batch_of(rows)
        if waiting:
            yield batch_of(list(packed(waiting)))
    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the token ids of documents (doc_id, text) into sequences of at most ``capacity`` ids.

    A document's ids are the tokenizer's and then ``end_id``, so null and empty texts have one.
    Returns one row per piece: doc_id, start and length within the document, the CRC-32 of its
    ids as little-endian 32-bit integers, doc_tokens, sequence_id and its offset there. Each id is
    in exactly one piece. Repeated rows and rows without an id are packed like any other; an empty
    table gives an empty result. Which documents share a sequence depends on the order in which
    rows reach a task.
    """
    pieces = id_and_text(docs).mapInArrow(
        _cut(tokenizer_json, capacity, end_id),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")
    return pieces.repartition(F.xxhash64("doc_id", "start", "ids_crc32")).mapInArrow(_place(capacity), PLACED_DDL)


def read_tokenizer(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's content, which travels with the tasks; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table packed into sequences of 2048 tokens."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"), read_tokenizer())
