"""Near-duplicate vectors by cross-polytope hashing.

1. Equal vectors with equal labels form one class, so masses of copies cost one row each.
2. Each class is rotated at random (three times random signs and a fast Hadamard transform). Its
   largest coordinate, with its sign, is one hash; three hashes make a bucket, and the next best
   coordinates give seven more buckets to probe. Over five tables, a pair at a cosine of 0.93
   shares no bucket with a probability of 2 in 10,000; closer pairs are lost far more rarely.
3. Buckets hold tight groups. Classes within half the angle of a bucket's smallest id become its
   family. Any two of them are linked for certain, so a family of a million is counted, not compared.
4. Families that share a bucket are compared by their leaders. Mostly, the leaders' angle and the
   families' radii decide for all members at once; otherwise the members are compared one by one.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.llm.common import join_groups, read_corpus_table, slices, stored, with_size_checked
from hatelens.llm.components import linked_components
from hatelens.llm.near_dedup import mixed

COSINE = 0.93

TABLES, HASHES, ROTATIONS = 5, 3, 3
#: Coordinates of each rotation that may stand in for the largest, and buckets of each table that a vector is in.
CHOICES, BUCKETS = 3, 8
COMBINATIONS = np.array(list(itertools.product(range(CHOICES), repeat=HASHES)))

#: Angles closer to a bound than this are left to an exact comparison.
ANGLE_ERROR = 1e-6


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row (of a power of two values), without its scale."""
    half = 1
    while half < rows.shape[-1]:
        pairs = rows.reshape(*rows.shape[:-1], -1, 2, half)
        rows = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], -2).reshape(rows.shape)
        half *= 2
    return rows


def bucket_keys(vectors: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """The TABLES * BUCKETS buckets of each row; ``salt`` parts rows that must not meet."""
    width = vectors.shape[1]
    size = 1 << max(width - 1, 1).bit_length()
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (TABLES, HASHES, ROTATIONS, size))
    padded = np.zeros((len(vectors), size))
    padded[:, :width] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = []
    for table in range(TABLES):
        loss = np.zeros((len(vectors), len(COMBINATIONS)))
        code = np.zeros((len(vectors), len(COMBINATIONS)), np.uint64)
        for turn, position in zip(signs[table], COMBINATIONS.T):
            rotated = padded
            for sign in turn:
                rotated = hadamard(rotated * sign) / math.sqrt(size)
            best = np.argpartition(-np.abs(rotated), min(CHOICES, size - 1), axis=1)[:, :CHOICES]
            best = np.take_along_axis(best, np.argsort(-np.abs(np.take_along_axis(rotated, best, 1)), axis=1), 1)
            position = np.minimum(position, best.shape[1] - 1)
            value = np.take_along_axis(rotated, best, 1)
            loss += ((np.abs(value[:, :1]) - np.abs(value)) ** 2)[:, position]
            code = code * np.uint64(2 * size) + (2 * best + (value > 0)).astype(np.uint64)[:, position]
        nearest = np.argsort(loss, axis=1, kind="stable")[:, :BUCKETS]
        keys.append(mixed(np.take_along_axis(code, nearest, 1) * np.uint64(TABLES) + np.uint64(table)))
    return mixed(np.concatenate(keys, axis=1) ^ salt[:, None]).view(np.int64)


def _by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each length and their values as a matrix."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), int(length))


def _class_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1000):
        keys = []
        for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector")):
            values = vector.values
            usable = label is not None and values is not None and len(values) and not values.null_count
            numbers = values.to_numpy(zero_copy_only=False) + 0.0 if usable else None  # the sum turns -0.0 into 0.0
            usable = usable and np.isfinite(numbers).all() and numbers.any()
            keys.append(xxhash.xxh3_128_digest(f"{label}\n".encode() + numbers.tobytes()) if usable else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(keys, pa.binary()), batch.column("label"), batch.column("vector")],
            ["vec_id", "class_key", "label", "vector"])


def _in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1000):
        ids = batch.column("id").to_numpy()
        salts = np.array([xxhash.xxh3_64_intdigest(label) for label in batch.column("label").to_pylist()], np.uint64)
        for rows, vectors in _by_length(batch.column("vector")):
            keys = bucket_keys(scaled(vectors), salts[rows] + np.uint64(vectors.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.repeat(ids[rows], keys.shape[1]))], ["key", "id"])


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows brought near length 1 by powers of two, so that squares neither overflow nor vanish."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponent)


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1000):
        cosines = np.zeros(batch.num_rows)
        for rows, left in _by_length(batch.column("left")):
            right = batch.column("right").take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(left.shape)
            left, right = scaled(left), scaled(right)
            dots, lefts, rights = (np.einsum("ij,ij->i", x, y) for x, y in ((left, right), (left, left), (right, right)))
            cosines[rows] = dots / (np.sqrt(lefts) * np.sqrt(rights))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(cosines)], ["a", "b", "cosine"])


def _measured(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids with the cosine of their vectors, as a stored table."""
    left = points.select(F.col("id").alias("a"), F.col("vector").alias("left"))
    right = points.select(F.col("id").alias("b"), F.col("vector").alias("right"))
    joined = pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right")
    return stored(joined.mapInArrow(_cosines, "a long, b long, cosine double"), "cosines")


def _angle(cosine: str) -> Column:
    return F.acos(F.least(F.greatest(F.col(cosine), F.lit(-1.0)), F.lit(1.0)))


def _both_ways(links: DataFrame) -> DataFrame:
    """For each end of a link (a, b), the size of the other end: id and n."""
    return links.select(F.col("a").alias("id"), F.col("b_size").alias("n")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a_size").alias("n"))).groupBy("id").agg(F.sum("n").alias("n"))


def _families(shared: DataFrame, points: DataFrame, cosine: float) -> DataFrame:
    """Each id of the buckets with its leader, and the angle between them."""
    stars = stored(shared.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(), "stars")
    near = _measured(stars, points).where(F.col("cosine") >= math.cos(math.acos(cosine) / 2) + ANGLE_ERROR)
    leaders = near.groupBy("b").agg(F.min(F.struct("a", "cosine")).alias("leader"))
    return stored(shared.select("id").distinct().join(points.select("id", "group_size"), "id")
                  .join(leaders, F.col("id") == F.col("b"), "left").select(
        "id", "group_size", F.coalesce("leader.a", "id").alias("leader"),
        F.coalesce(_angle("leader.cosine"), F.lit(0.0)).alias("angle")), "vector-families")


def linked_vectors(shared: DataFrame, points: DataFrame, cosine: float) -> DataFrame:
    """Links of the vectors in ``shared`` buckets (key, id, centre): id, n_links and component_id.

    ``points`` has one row an id: its vector and group_size, the rows that it stands for.
    """
    members = _families(shared, points, cosine)
    families = stored(members.groupBy("leader").agg(
        F.sum("group_size").alias("size"), F.max("angle").alias("radius"),
        (F.count_if(F.col("id") != F.col("leader")) == 0).alias("alone")), "families")
    held = stored(shared.join(members.select("id", "leader"), "id").select("key", "leader").distinct(), "family-buckets")
    pairs = held.select("key", F.col("leader").alias("a")).join(held.select("key", F.col("leader").alias("b")), "key")
    pairs = _measured(stored(pairs.where("a < b").select("a", "b").distinct(), "family-pairs"), points)

    def side(name: str) -> DataFrame:
        return families.toDF(name, f"{name}_size", f"{name}_radius", f"{name}_alone")

    bound, angle = math.acos(cosine), _angle("cosine")
    spread = F.col("a_radius") + F.col("b_radius")
    single = F.col("a_alone") & F.col("b_alone")
    judged = stored(pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "a_size", "b_size", angle.alias("apart"),
        F.when(single, F.when(F.col("cosine") >= cosine, "all").otherwise("none"))
        .when(angle + spread <= bound - ANGLE_ERROR, "all").when(angle - spread > bound + ANGLE_ERROR, "none")
        .otherwise("some").alias("linked")).where("linked <> 'none'"), "family-links")

    def ends(name: str) -> DataFrame:
        return members.select(F.col("leader").alias(f"{name}_leader"), F.col("id").alias(name),
                              F.col("group_size").alias(f"{name}_size"), F.col("angle").alias(f"{name}_angle"))

    some = judged.where("linked = 'some'").select(F.col("a").alias("a_leader"), F.col("b").alias("b_leader"), "apart")
    some = stored(some.join(ends("a"), "a_leader").join(ends("b"), "b_leader").where(
        F.col("apart") - F.col("a_angle") - F.col("b_angle") <= bound + ANGLE_ERROR), "member-pairs")
    found = stored(some.join(_measured(some.select("a", "b"), points).where(F.col("cosine") >= cosine), ["a", "b"]), "member-links")

    whole = judged.where("linked = 'all'")
    roots = linked_components(whole.select("a", "b").unionByName(
        found.select(F.col("a_leader").alias("a"), F.col("b_leader").alias("b"))))
    return (members.join(families.select("leader", "size"), "leader")
            .join(_both_ways(whole).select(F.col("id").alias("leader"), F.col("n").alias("by_family")), "leader", "left")
            .join(_both_ways(found).withColumnRenamed("n", "by_member"), "id", "left")
            .join(roots, F.col("leader") == F.col("child"), "left")
            .select("id", (F.col("size") - 1 + F.coalesce("by_family", F.lit(0)) + F.coalesce("by_member", F.lit(0))).alias("n_links"),
                    F.coalesce("parent", "leader").alias("component_id")))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors (vec_id, embedding, label) with equal labels and a cosine of at least ``cosine``.

    Returns one row per input row: vec_id, n_links (the other rows that it is linked with),
    component_id (the smallest id that links lead to, else its own) and kept (vec_id =
    component_id). Vectors that are null, empty, zero or hold null or non-finite components, and
    those without an id or a label, are linked with nothing; neither are vectors of different
    lengths. Repeated rows are linked with each other. An id that different vectors share is linked
    with copies only. An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    keyed = rows.mapInArrow(_class_keys, "vec_id long, class_key binary, label string, vector array<double>")
    keys = stored(keyed.select("vec_id", "class_key"), "vector-keys")
    usable = F.col("class_key").isNotNull() & F.col("vec_id").isNotNull()
    classes = stored(keyed.where(usable).groupBy("class_key").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("group_size"), F.any_value("label").alias("label"),
        F.any_value("vector").alias("vector")), "vector-classes")
    unclear = stored(classes.groupBy("id").count().where("count > 1").select("id"), "shared-ids")
    points = classes.join(with_size_checked(unclear), "id", "left_anti")

    buckets = stored(points.select("id", "label", "vector").mapInArrow(_in_buckets, "key long, id long"), "vector-buckets")
    centres = buckets.groupBy("key").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    shared = stored(join_groups(buckets, stored(centres, "centres"), "key", buckets.count()).select("key", "id", "centre"), "shared-buckets")
    links = linked_vectors(shared, points, cosine)

    answer = stored(classes.select("class_key", "id", "group_size").join(links, "id", "left").select(
        "class_key", "group_size", F.coalesce("n_links", F.col("group_size") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")), "vector-links")
    found = join_groups(keys.where(usable), answer, "class_key", keys.count())
    alone = keys.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))
