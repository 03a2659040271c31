"""Vocabulary, id sequences, embedding tables and pooled comment vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatelens.functions.words import words
from hatelens.operators.ranking import global_rank

# Position multiplier for the first-appearance key (id * 1e9 + position);
# exact for comments of fewer than a billion words.
_POS_SCALE = 10 ** 9

#: Comments whose word vectors are pooled in one go, on average.
POOLED_TOGETHER = 10_000


def word_positions(corpus: DataFrame) -> DataFrame:
    """``id, pos, word`` for every word occurrence (rows without words give none)."""
    return (corpus.select("id", F.posexplode_outer(words(F.col("content"))).alias("pos", "word"))
            .filter(F.col("pos").isNotNull()))


def fit_vocabulary(train: DataFrame) -> DataFrame:
    """``word, word_id, freq`` from the train rows.

    ``word_id`` ranks words from 1 by frequency, ties broken by first
    appearance (rows by ascending id, words by position). Counting is a hash
    aggregation with a fixed-width first-appearance key; numbering is a
    distributed global rank, not a single-partition window.
    """
    key = (F.col("id").cast("decimal(38,0)") * F.lit(_POS_SCALE).cast("decimal(38,0)")
           + F.col("pos").cast("decimal(38,0)")).cast("decimal(38,0)")
    stats = (word_positions(train).groupBy("word")
             .agg(F.count(F.lit(1)).alias("freq"), F.min(key).alias("first")))
    ranked = global_rank(stats, [F.col("freq").desc(), F.col("first").asc()], rank_col="word_id")
    return ranked.select("word", F.col("word_id").cast("int"), F.col("freq").cast("long"))


def texts_to_ids(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``id, word_ids``: known words' ids in text order; unknown words dropped, repeats kept.

    Rows with no known word keep an empty array (``posexplode_outer`` keeps
    them through the join and ``collect_list`` skips their nulls).
    """
    vocab = vocabulary.select("word", "word_id")
    occ = corpus.select("id", F.posexplode_outer(words(F.col("content"))).alias("pos", "word"))
    known = occ.join(vocab, "word", "left")
    grouped = known.groupBy("id").agg(F.array_sort(F.collect_list(
        F.when(F.col("word_id").isNotNull(), F.struct("pos", "word_id")))).alias("p"))
    return grouped.select("id", F.transform("p", lambda x: x["word_id"]).alias("word_ids"))


def embedding_matrix(vocabulary: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """``word_id, vector`` for ids 0..n: the word's vector, or ``dim`` zeros (always for id 0)."""
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    rows = (vocabulary.select("word", "word_id")
            .join(vectors.select("word", "vector"), "word", "left")
            .select("word_id", F.coalesce("vector", zeros).alias("vector")))
    pad = vocabulary.sparkSession.range(1).select(F.lit(0).cast("int").alias("word_id"), zeros.alias("vector"))
    return rows.unionByName(pad)


def token_vectors(ids: DataFrame, matrix: DataFrame) -> DataFrame:
    """``id, pos, word_id, vector`` for every known word position."""
    occ = ids.select("id", F.posexplode("word_ids").alias("pos", "word_id"))
    return occ.join(matrix, "word_id").select(
        "id", F.col("pos").cast("int"), "word_id", "vector")


def pooled_vectors(ids: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """``id, features``: per-dimension mean then per-dimension maximum of a comment's word vectors.

    ``vectors`` has the ``word_id`` and vector of words that have one; other known words count as
    zeros. Texts without a known word are left out. Comments are pooled in blocks, and each block gets
    the vector of each of its words once, so vectors are never copied for every use of a word. ``ids``
    is read three times and should be a stored table.
    """
    known = ids.where(F.size("word_ids") > 0)
    blocks = max(1, -(-known.count() // POOLED_TOGETHER))
    known = known.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "word_ids")
    used = (known.select(F.col("block").alias("used_in"), F.explode("word_ids").alias("word_id")).distinct()
            .join(vectors, "word_id").select("used_in", "word_id", "vector"))
    return known.groupBy("block").cogroup(used.groupBy("used_in")).applyInArrow(_pooled(dim), "id long, features array<float>")


def _pooled(dim: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(comments: pa.Table, used: pa.Table) -> pa.Table:
        words = comments["word_ids"].combine_chunks()
        sizes = words.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(used["word_id"].to_numpy())
        with_vector = used["word_id"].to_numpy()[order]
        # One row for each dimension; the last column has the zeros of words without a vector.
        table = np.zeros((dim, len(order) + 1))
        table[:, :-1] = used["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)[order].T + 0.0  # no negative zeros
        word_ids = words.flatten().to_numpy()
        at = np.searchsorted(with_vector, word_ids)
        at[np.append(with_vector, 0)[at] != word_ids] = len(order)
        features = np.empty((len(sizes), 2 * dim), dtype=np.float32)
        for i, values in enumerate(table):
            found = values[at]
            features[:, i] = np.add.reduceat(found, starts) / sizes
            features[:, dim + i] = np.maximum.reduceat(found, starts)
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * (2 * dim)
        return pa.table({"id": comments["id"], "features": pa.ListArray.from_arrays(offsets, features.ravel())})
    return run
