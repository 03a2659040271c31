"""Compression of vectors to one byte a part, by codebooks trained on whole numbers.

Components are scaled to integers, and each batch of vectors is stored once as dictionary codes: per
dimension the distinct integers that occur in it, and each vector's positions among them. A round of
training then tabulates, per dimension, the squared differences of the distinct integers to all
codebook entries, and the distances of all vectors are gathers from these tables, added up over the
dimensions of a part. Only sums and counts of each codebook entry leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.llm.common import join_groups, read_corpus_table, slices, stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096

#: Integers up to this size leave room for the sum of a vector's squared differences in 64 bits; others are counted exactly too, but slower.
MOST_FAST = 1 << 26
#: Integers are cut to this size, and errors to the largest 64-bit integer.
MOST_STORED = 1 << 62
MOST_ERROR = (1 << 63) - 1

BLOCKS = "ids array<bigint>, labels array<string>, sizes array<int>, integers binary, codes binary"

CODED = pa.schema([("vec_id", pa.int64()), ("label_key", pa.string()), ("code", pa.string()), ("error", pa.int64())])


def _part_of(width: int) -> np.ndarray:
    """The part that each dimension belongs to."""
    return np.arange(width) * PARTS // width


def _encoded(width: int):
    """Vectors of ``width`` components as blocks of dictionary codes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            scaled = np.clip(np.floor(vectors * SCALE), -MOST_STORED, MOST_STORED).astype(np.int64)
            found = [np.unique(column, return_inverse=True) for column in scaled.T]
            yield pa.RecordBatch.from_pydict({
                "ids": [batch.column("vec_id").to_pylist()], "labels": [batch.column("label_key").to_pylist()],
                "sizes": [[len(values) for values, _ in found]],
                "integers": [np.concatenate([values for values, _ in found]).tobytes()],
                "codes": [np.stack([codes for _, codes in found]).astype("<u2").tobytes()]},
                schema=pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())),
                                  ("sizes", pa.list_(pa.int32())), ("integers", pa.binary()), ("codes", pa.binary())]))
    return run


class _Block:
    """One stored batch: the distinct integers of each dimension and each vector's code for them."""

    def __init__(self, row: dict):
        self.ids, self.labels = row["ids"], row["labels"]
        integers = np.frombuffer(row["integers"], np.int64)
        if len(integers) and max(-int(integers.min()), int(integers.max())) > MOST_FAST:
            integers = integers.astype(object)
        self.integers = np.split(integers, np.cumsum(row["sizes"])[:-1])
        self.codes = np.frombuffer(row["codes"], "<u2").reshape(len(self.integers), -1)

    def nearest(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part and vector, the nearest entry (the first of equals) and its squared distance.

        ``codebooks`` has one row an entry and one column a dimension.
        """
        part_of = _part_of(len(self.integers))
        entries, errors = [], []
        for part in range(PARTS):
            distances = np.zeros((self.codes.shape[1], len(codebooks)), np.int64)
            for dimension in np.flatnonzero(part_of == part):
                wanted = codebooks[:, dimension]
                table = (self.integers[dimension][:, None] - wanted[None, :]) ** 2
                distances = distances + table[self.codes[dimension]]
            entries.append(distances.argmin(axis=1))
            errors.append(distances.min(axis=1))
        return np.stack(entries), np.stack(errors)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield _Block(batch.slice(i, 1).to_pylist()[0])


def _fits(codebooks: list[list[int]]) -> np.ndarray:
    small = all(abs(value) <= MOST_FAST for entry in codebooks for value in entry)
    return np.array(codebooks, np.int64 if small else object)


def _sums(codebooks: list[list[int]]):
    """What each partition adds to the entries of ``codebooks``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = _fits(codebooks)
        width = books.shape[1]
        part_of = _part_of(width)
        totals, counts = np.zeros(books.shape, object), np.zeros((PARTS, len(books)), np.int64)
        for block in _blocks(batches):
            nearest, _ = block.nearest(books)
            for part in range(PARTS):
                counts[part] += np.bincount(nearest[part], minlength=len(books))
            for dimension, (integers, codes) in enumerate(zip(block.integers, block.codes)):
                values = integers[codes]
                own = nearest[part_of[dimension]]
                for entry in range(len(books)):
                    totals[entry, dimension] += int(values[own == entry].sum())
        rows = [{"part": part, "entry": entry, "vectors": int(counts[part, entry]),
                 "sums": [str(total) for total in totals[entry, part_of == part]]}
                for part in range(PARTS) for entry in range(len(books)) if counts[part, entry]]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("part", pa.int32()), ("entry", pa.int32()), ("vectors", pa.int64()), ("sums", pa.list_(pa.string()))]))
    return run


def _trained(blocks: DataFrame, codebooks: list[list[int]]) -> list[list[int]]:
    """The codebooks after one round. The driver gets one row for each part and entry."""
    part_of = _part_of(len(codebooks[0]))
    partial = blocks.mapInArrow(_sums(codebooks), "part int, entry int, vectors bigint, sums array<string>")
    exact = F.transform("sums", lambda total: total.cast("decimal(38,0)"))
    widest = int(np.bincount(part_of).max())
    totals = partial.withColumn("sums", exact).groupBy("part", "entry").agg(
        F.sum("vectors").alias("vectors"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(widest)]).alias("sums"))
    trained = [list(entry) for entry in codebooks]
    for row in totals.collect():
        for dimension, total in zip(np.flatnonzero(part_of == row["part"]), row["sums"]):
            trained[row["entry"]][dimension] = int(total) // row["vectors"]
    return trained


def codebook_digest(codebooks: list[list[int]]) -> str:
    """SHA-256 of all codebook integers, by part, entry and position within the part."""
    part_of = _part_of(len(codebooks[0])) if codebooks else np.empty(0)
    values = [str(entry[i]) for part in range(PARTS) for entry in codebooks for i in np.flatnonzero(part_of == part)]
    return hashlib.sha256(",".join(values).encode()).hexdigest()


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors (vec_id, vector, label_key) without those that are null, empty or hold a null or non-finite component."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(F.hex(F.col("label").cast("string")), F.lit("-")).alias("label_key"))
    return rows.where((F.size("vector") > 0) & F.forall("vector", finite))


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, list[list[int]]]:
    """Code each vector (vec_id, embedding, label) by the nearest entry of each part's codebook.

    Returns the coded vectors and the codebooks, one list of integers an entry. The vectors have
    vec_id, label_key, code (one byte a part, in hex) and error (the squared distances, summed
    over the parts). Codebooks start as the vectors with the smallest ids; with fewer vectors than
    entries they are shorter. Unusable vectors are dropped, and so are those of another length
    than the one with the smallest id. Repeated rows count as often as they occur. An empty table
    gives an empty result and no codebooks.
    """
    usable = usable_vectors(vectors)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(1).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], "vec_id long, label_key string, code string, error long"), []
    width = len(first[0]["vector"])
    usable = usable.where(F.size("vector") == width)
    starts = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    codebooks = [[max(-MOST_STORED, min(MOST_STORED, int(np.floor(x * SCALE)))) for x in row["vector"]] for row in starts]
    blocks = stored(usable.mapInArrow(_encoded(width), BLOCKS), "vector-blocks")
    for _ in range(ROUNDS):
        codebooks = _trained(blocks, codebooks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = _fits(codebooks)
        for block in _blocks(batches):
            nearest, errors = block.nearest(books)
            yield pa.RecordBatch.from_arrays([
                pa.array(block.ids, pa.int64()), pa.array(block.labels, pa.string()),
                pa.array([bytes(column).hex() for column in nearest.T.astype(np.uint8)], pa.string()),
                pa.array([min(int(error), MOST_ERROR) for error in errors.sum(axis=0)], pa.int64())], schema=CODED)

    return blocks.mapInArrow(coded, "vec_id long, label_key string, code string, error long"), codebooks


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of the whole embeddings table, with the error of each label."""
    coded, codebooks = compress_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    coded = stored(coded, "vector-codes")
    labels = stored(coded.groupBy("label_key").agg(
        F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(MOST_ERROR)).cast("long").alias("label_error"), F.count(F.lit(1)).alias("group_size")), "label-errors")
    return join_groups(coded, labels, "label_key", coded.count()).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
