"""Near-duplicate groups by one-permutation MinHash.

1. One hash per shingle. The hash's first bits choose one of 256 bins, each bin keeps its
   smallest hash, and an empty bin borrows from a full one along a fixed probe order of its own
   (optimal densification).
2. Documents with the same shingle set form one class, so masses of copies cost one row each.
3. 42 bands of 6 bins are the buckets. A pair at a similarity of 0.8 shares none with a
   probability of 3 in a million. Each bucket links its members to one centre, not to each other.
4. Links are confirmed on the full sets. Where a centre leaves members of its bucket apart, a
   second pass looks for links among them by their rarest shingles, so that no link hangs on the
   choice of centre.
5. Linked classes are joined into components by alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.llm.common import (has_clear_ids, id_and_text, join_groups, read_corpus_table, slices, stored, unused_name,
                                 with_ids, with_size_checked, without_ids)
from hatelens.llm.components import linked_components

BIN_BITS, BANDS, ROWS = 8, 42, 6
BINS = 1 << BIN_BITS

_random = np.random.default_rng(20)
#: For each bin, the order in which it looks for a full one when it is empty.
PROBES = np.stack([_random.permutation(BINS) for _ in range(BINS)])
BAND_FACTORS = _random.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``size`` words; with fewer words, of the whole sequence."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    rolled = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        rolled = rolled * STEP + hashes[i:len(words) - size + 1 + i]
    return np.unique(mixed(rolled))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The document's bucket in each band, from its sorted shingle hashes (at least one)."""
    bins = (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full = np.zeros(BINS, bool)
    full[bins[first]] = True
    smallest = np.zeros(BINS, np.uint64)
    smallest[bins[first]] = shingles[first]
    empty = np.flatnonzero(~full)
    if len(empty):
        probes = PROBES[empty]
        smallest[empty] = smallest[probes[np.arange(len(empty)), full[probes].argmax(axis=1)]]
    rows = smallest[:BANDS * ROWS].reshape(BANDS, ROWS)
    return mixed((rows * BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, keys, bands = [], [], []
            for text in batch.column("text"):
                shingles = shingle_hashes(text.as_py(), size)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_keys(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])
    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_hashes(text.as_py(), size).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])
    return run



def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have the wanted similarity, as a stored table."""
    left = sets.select(F.col("id").alias("b"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("a"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return stored(pairs.join(left, "b").join(right, "a").where(
        100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b"), "confirmed")


def _sizes_allow(n: str, m: str, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _pairs_across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (id, root) that may be linked though their roots differ.

    Two sets can only reach the similarity if they share one of their rarest shingles: of n
    shingles, those that are left when percent of n are set aside, and one more. The smaller set needs
    a larger overlap for its size, so it has about half as many such shingles (``few``). That keeps
    texts of one template apart, whose rare shingles differ but which share most others. From their first
    common shingle on, both sets must also have enough shingles left for the overlap. Members of a
    shingle's largest component are compared with the others only, so a mass of near copies
    doesn't meet itself.
    """
    shingles = members.join(sets, "id").select(
        "id", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = shingles.join(common, "shingle").groupBy("id", "root", "n").agg(
        F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
    own = F.col("n") - F.size("shared")
    depth = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - own
    few = F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent)) + 1 - own
    rare = shared.where(depth > 0).select(
        "id", "root", "n", own.alias("own"), few.alias("few"), F.posexplode(F.slice("shared", F.lit(1), depth.cast("int"))))
    rare = stored(rare.select(
        "id", "root", "n", F.col("col.shingle"), (F.col("n") - F.col("own") - F.col("pos")).alias("left"),
        (F.col("pos") < F.col("few")).alias("few")), "rare-shingles")
    main = (rare.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("members"))
            .groupBy("shingle").agg(F.max(F.struct("members", "root")).alias("main"), F.count(F.lit(1)).alias("roots"))
            .where("roots > 1").select("shingle", F.col("main.root").alias("main")))
    aside = rare.join(main, "shingle").where("root <> main").select(
        "shingle", F.col("id").alias("other"), F.col("root").alias("other_root"), F.col("n").alias("m"),
        F.col("left").alias("other_left"), F.col("few").alias("other_few"))
    enough_left = (100 + percent) * F.least("left", "other_left") >= percent * (F.col("n") + F.col("m"))
    smaller = rare.where("few").join(aside, "shingle").where("n <= m")
    larger = rare.join(aside.where("other_few"), "shingle").where("n >= m")
    return (smaller.unionByName(larger)
            .where((F.col("root") != F.col("other_root")) & _sizes_allow("n", "m", percent) & enough_left)
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose word shingles overlap by ``percent`` of their union.

    Words are split at ASCII white space and compared without regard to the case of A-Z. Returns
    one row per input row: doc_id, n_shingles, component_id (the smallest id that links lead to,
    else its own) and kept (doc_id = component_id). Null and empty texts have no shingles and
    are linked with nothing. Rows that repeat an id share its answer. A row without an id takes
    no part: its component is null and it is kept. An empty table gives an empty result.
    """
    docs = id_and_text(docs)
    sketches = stored(docs.mapInArrow(
        _sketches(shingle_words), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    classes = stored(sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("group_size"),
        F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands")), "shingle-classes")
    buckets = classes.select(F.explode("bands").alias("key"), F.col("class_id").alias("id"), "n")
    centres = (buckets.groupBy("key").agg(F.min(F.struct("id", "n")).alias("centre"), F.count(F.lit(1)).alias("size"))
               .where("size > 1").select("key", "centre"))
    buckets = stored(buckets.join(centres, "key"), "shared-buckets")

    sets = with_ids(docs, stored(buckets.select(F.col("id").alias("doc_id")).distinct(), "bucketed"))
    sets = stored(sets.mapInArrow(_shingle_sets(shingle_words), "id long, shingles array<long>"), "shingle-sets")
    stars = stored(buckets.where((F.col("id") != F.col("centre.id")) & _sizes_allow("n", "centre.n", percent))
                   .select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct(), "stars")
    links = _confirmed(stars, sets, percent)
    roots = linked_components(links)

    members = (buckets.join(roots, F.col("id") == F.col("child"), "left")
               .select("key", "id", F.coalesce("parent", "id").alias("root")))
    split = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = stored(members.join(split.select("key"), "key").select("id", "root").distinct(), "split-members")
    across = stored(_pairs_across(apart, sets, percent).join(stars, ["a", "b"], "left_anti"), "pairs-across")
    more = _confirmed(across, sets, percent)
    if not more.isEmpty():
        roots = linked_components(links.unionByName(more))

    answer = classes.join(roots, F.col("class_id") == F.col("child"), "left").select(
        "set_key", "group_size", F.coalesce("parent", "class_id").alias("component_id"))
    found = join_groups(sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL").select(
        "doc_id", "n_shingles", "set_key"), stored(answer, "class-components"), "set_key", sketches.count())
    alone = sketches.where("set_key IS NULL OR doc_id IS NULL").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return found.select(columns).unionByName(alone.select(columns)).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table, on shingles of four words."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"), shingle_words=4)


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    That is the one with the smallest id. Where ids repeat or are missing, rows are numbered first, so that each counts for itself.
    """
    if has_clear_ids(docs.select(F.col("doc_id").cast("long").alias("doc_id"))):
        found = near_duplicate_groups(docs, shingle_words)
        return without_ids(docs, stored(found.where(~F.col("kept")).select("doc_id"), "near-duplicates"))
    name = unused_name(docs, "row_number")
    numbered = stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicate_groups(numbered.select(F.col(name).alias("doc_id"), "text"), shingle_words)
    dropped = stored(found.where(~F.col("kept")).select(F.col("doc_id").alias(name)), "near-duplicates")
    return numbered.join(with_size_checked(dropped), name, "left_anti").drop(name)
