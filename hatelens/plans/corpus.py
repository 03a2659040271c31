"""Corpus jobs: typed ingest, projections, label encodings and split statistics."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hatelens.functions import labels as L
from hatelens.labels import LEVEL_COLUMNS, N_LEVELS
from hatelens.operators import corpus as C
from hatelens.sources import tables
from hatelens.sources.sinks import output_path, write_parquet

_VALID_SQL = ("individual BETWEEN 0 AND 3 AND groups BETWEEN 0 AND 3 AND religion BETWEEN 0 AND 3 "
             "AND race BETWEEN 0 AND 3 AND politics BETWEEN 0 AND 3")
_LEVELS_SQL = "[individual, groups, religion, race, politics]"


def ingest_labelled_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the labelled corpus with its declared schema and validate the levels.

    Valid rows (five levels non-null and in 0-3) are written as the corpus table
    ``id, content, split, levels`` partitioned by split, with null content as the
    empty string and text otherwise untouched. Other rows go to a quarantine
    table with the reason, so corpus plus quarantine equals the input.
    """
    raw = C.with_levels(tables.corpus(spark, data_dir))
    good = raw.filter("valid").select("id", F.coalesce("content", F.lit("")).alias("content"), "split", "levels")
    bad = raw.filter(~F.col("valid")).select(
        "id", "content", "split", *LEVEL_COLUMNS, C.quarantine_reason().alias("reason"))
    write_parquet(bad, output_path(spark, "ingest_labelled_corpus", "quarantine", out_dir))
    return write_parquet(good, output_path(spark, "ingest_labelled_corpus", "corpus", out_dir), ["split"])


INGEST_LABELLED_CORPUS_SQL = f"""
SELECT id, coalesce(content, '') AS content, split, {_LEVELS_SQL} AS levels
FROM annotated_comments WHERE {_VALID_SQL}
"""


def project_text_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus row as its text (null as empty) and raw level vector, nulls kept."""
    return tables.corpus(spark, data_dir).select(
        "id", "split", F.coalesce("content", F.lit("")).alias("text"), L.level_vector().alias("levels"))


PROJECT_TEXT_LEVELS_SQL = f"""
SELECT id, split, coalesce(content, '') AS text, {_LEVELS_SQL} AS levels FROM annotated_comments
"""


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split, valid or not."""
    return tables.corpus(spark, data_dir).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


SPLIT_SIZES_SQL = "SELECT split, count(*) AS rows FROM annotated_comments GROUP BY split"


def corpus_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per split, target and level 0-3, zero counts included."""
    return C.split_label_distribution(tables.corpus(spark, data_dir))


CORPUS_LABEL_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT DISTINCT split FROM annotated_comments),
t AS (SELECT * FROM (VALUES ('individual'), ('groups'), ('religion'), ('race'), ('politics')) t(target)),
l AS (SELECT * FROM range(0, 4) l(level)),
v AS (SELECT split, unnest({_LEVELS_SQL}) AS lv,
             unnest(['individual', 'groups', 'religion', 'race', 'politics']) AS target
      FROM annotated_comments WHERE {_VALID_SQL})
SELECT s.split, t.target, l.level::INT AS level, count(v.lv) AS rows
FROM s CROSS JOIN t CROSS JOIN l
LEFT JOIN v ON v.split = s.split AND v.target = t.target AND v.lv = l.level
GROUP BY ALL
"""


def conflicting_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts found in two or more valid rows whose level vectors differ.

    Texts are compared exactly; null and empty content are ignored. The count
    of distinct labelings is computed first, so ids are only gathered for the
    texts that conflict.
    """
    valid = C.valid_corpus(tables.corpus(spark, data_dir)).filter(
        F.col("content").isNotNull() & (F.col("content") != ""))
    per_labeling = valid.groupBy("content", "levels").agg(F.count(F.lit(1)).alias("n"))
    conflicts = (per_labeling.groupBy("content")
                 .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("labelings"))
                 .filter(F.col("labelings") > 1))
    members = (valid.join(conflicts.select("content"), "content", "left_semi")
               .groupBy("content")
               .agg(F.array_sort(F.collect_list("id")).alias("ids"),
                    F.array_sort(F.collect_set("split")).alias("splits")))
    return conflicts.join(members, "content").select(
        "content", F.col("rows").cast("long"), F.col("labelings").cast("long"), "ids", "splits")


CONFLICTING_DUPLICATE_TEXTS_SQL = f"""
SELECT content, count(*) AS rows, count(DISTINCT {_LEVELS_SQL}) AS labelings,
       list_sort(list(id)) AS ids, list_sort(list(DISTINCT split)) AS splits
FROM annotated_comments
WHERE {_VALID_SQL} AND content IS NOT NULL AND content <> ''
GROUP BY content HAVING count(DISTINCT {_LEVELS_SQL}) > 1
"""


def cross_split_text_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct texts shared by each pair of splits (a leakage check).

    Each text is reduced to the small set of splits it occurs in; pairs come
    from that set, so no row is ever paired with another row. Every pair of
    splits present gets a row, with 0 when nothing is shared.
    """
    corpus = tables.corpus(spark, data_dir)
    texts = corpus.filter(F.col("content").isNotNull() & (F.col("content") != ""))
    per_text = texts.groupBy("content").agg(F.array_sort(F.collect_set("split")).alias("s"))
    shared = (per_text
              .select(F.explode(_pairs(F.col("s"))).alias("p"))
              .groupBy(F.col("p.a").alias("split_a"), F.col("p.b").alias("split_b"))
              .agg(F.count(F.lit(1)).alias("shared_texts")))
    all_pairs = (corpus.select("split").distinct()
                 .agg(F.array_sort(F.collect_list("split")).alias("s"))
                 .select(F.explode(_pairs(F.col("s"))).alias("p"))
                 .select(F.col("p.a").alias("split_a"), F.col("p.b").alias("split_b")))
    return (all_pairs.join(shared, ["split_a", "split_b"], "left")
            .select("split_a", "split_b", F.coalesce("shared_texts", F.lit(0)).cast("long").alias("shared_texts")))


def _pairs(sorted_values: F.Column) -> F.Column:
    """All (a, b) with a before b from a sorted array of distinct values."""
    return F.filter(
        F.flatten(F.transform(sorted_values, lambda a: F.transform(
            sorted_values, lambda b: F.struct(a.alias("a"), b.alias("b"))))),
        lambda p: p["a"] < p["b"])


CROSS_SPLIT_TEXT_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT split FROM annotated_comments),
p AS (SELECT a.split AS split_a, b.split AS split_b FROM s a JOIN s b ON a.split < b.split),
t AS (SELECT DISTINCT content, split FROM annotated_comments WHERE content IS NOT NULL AND content <> ''),
c AS (SELECT x.split AS split_a, y.split AS split_b, count(*) AS n
      FROM t x JOIN t y ON x.content = y.content AND x.split < y.split GROUP BY ALL)
SELECT p.split_a, p.split_b, coalesce(c.n, 0) AS shared_texts
FROM p LEFT JOIN c ON c.split_a = p.split_a AND c.split_b = p.split_b
"""


def split_token_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, lower median and maximum of white-space separated words per split.

    The exact lower median is ``percentile_disc(0.5)``, whose buffer holds one
    count per distinct length, so memory stays small however many rows a split has.
    """
    lengths = C.token_lengths(tables.corpus(spark, data_dir))
    return lengths.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n)").cast("int").alias("median_tokens"),
        F.max("n").cast("int").alias("max_tokens"))


SPLIT_TOKEN_LENGTH_STATS_SQL = r"""
WITH l AS (
  SELECT split, len(list_filter(regexp_split_to_array(coalesce(content, ''), '[\s\p{Z}]+'), lambda x: x <> '')) AS n
  FROM annotated_comments)
SELECT split, count(*) AS rows, quantile_disc(n, 0.5)::INT AS median_tokens, max(n)::INT AS max_tokens
FROM l GROUP BY split
"""


def _valid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.valid_corpus(tables.corpus(spark, data_dir))


def multi_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen bits per valid row: bit 3t + l - 1 for target t at level l in 1-3."""
    return _valid_levels(spark, data_dir).select("id", L.multi_hot(F.col("levels")).alias("bits"))


MULTI_HOT_LABELS_SQL = f"""
SELECT id, flatten(list_transform({_LEVELS_SQL}, lambda x: list_transform([1, 2, 3], lambda l: (x = l)::INT))) AS bits
FROM annotated_comments WHERE {_VALID_SQL}
"""


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty bits per valid row: five one-hot groups of four."""
    return _valid_levels(spark, data_dir).select("id", L.one_hot(F.col("levels")).alias("bits"))


ONE_HOT_LABELS_SQL = f"""
SELECT id, flatten(list_transform({_LEVELS_SQL}, lambda x: list_transform([0, 1, 2, 3], lambda l: (x = l)::INT))) AS bits
FROM annotated_comments WHERE {_VALID_SQL}
"""


def target_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each target is present (level 1-3) in each valid row."""
    return _valid_levels(spark, data_dir).select("id", L.presence(F.col("levels")).alias("presence"))


TARGET_PRESENCE_SQL = f"""
SELECT id, list_transform({_LEVELS_SQL}, lambda x: (x > 0)::INT) AS presence
FROM annotated_comments WHERE {_VALID_SQL}
"""


def render_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label strings ``target#level`` of each valid row, in target order."""
    return _valid_levels(spark, data_dir).select("id", L.render_labels(F.col("levels")).alias("labels"))


RENDER_LABELS_SQL = f"""
SELECT id, list_filter([
  CASE individual WHEN 1 THEN 'individual#clean' WHEN 2 THEN 'individual#offensive' WHEN 3 THEN 'individual#hate' END,
  CASE groups WHEN 1 THEN 'groups#clean' WHEN 2 THEN 'groups#offensive' WHEN 3 THEN 'groups#hate' END,
  CASE religion WHEN 1 THEN 'religion#clean' WHEN 2 THEN 'religion#offensive' WHEN 3 THEN 'religion#hate' END,
  CASE race WHEN 1 THEN 'race#clean' WHEN 2 THEN 'race#offensive' WHEN 3 THEN 'race#hate' END,
  CASE politics WHEN 1 THEN 'politics#clean' WHEN 2 THEN 'politics#offensive' WHEN 3 THEN 'politics#hate' END
], lambda x: x IS NOT NULL) AS labels
FROM annotated_comments WHERE {_VALID_SQL}
"""


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Texts in Unicode form NFC."""
    return texts.map(lambda text: text if text is None else unicodedata.normalize("NFC", text))


def repair_corpus_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge repeated comments, settle their levels and keep each text in one split; written as a table.

    Texts are equal when their NFC forms are. Each target gets its most frequent level, the highest
    on ties. A text stays in test if any of its rows is there, else in dev, else in train, so that the
    test split loses nothing. Invalid rows and those without content are left out.
    """
    rows = tables.corpus(spark, data_dir).where(L.valid_levels() & (F.col("content") != "")).withColumn("content", composed("content"))

    def votes(target: str) -> F.Column:
        return F.array(*[F.struct(F.count_if(F.col(target) == level).alias("rows"), F.lit(level).alias("level")) for level in range(N_LEVELS)])

    merged = rows.groupBy("content").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("rows"), *[votes(target).alias(target) for target in LEVEL_COLUMNS],
        *[F.bool_or(F.col("split") == split).alias(f"in_{split}") for split in ("test", "dev")])
    winner = {target: F.array_max(target) for target in LEVEL_COLUMNS}
    disputed = F.greatest(*[winner[target]["rows"] < F.col("rows") for target in LEVEL_COLUMNS])
    repaired = merged.select(
        "id", "content", *[winner[target]["level"].alias(target) for target in LEVEL_COLUMNS],
        F.when(F.col("in_test"), "test").when(F.col("in_dev"), "dev").otherwise("train").alias("split"), "rows", disputed.alias("disputed"))
    return write_parquet(repaired, output_path(spark, "repair_corpus_splits", "repaired", out_dir))


REPAIR_CORPUS_SPLITS_SQL = f"""
WITH v AS (SELECT * REPLACE (nfc_normalize(content) AS content) FROM annotated_comments WHERE content <> '' AND {_VALID_SQL}),
n AS (SELECT content, target, level, count(*) AS n
      FROM (UNPIVOT v ON individual, groups, religion, race, politics INTO NAME target VALUE level) GROUP BY ALL),
w AS (SELECT content, target, arg_max(level, n * 4 + level) AS level, count(*) > 1 AS disputed FROM n GROUP BY ALL),
p AS (SELECT content, bool_or(disputed) AS disputed, {", ".join(f"max(level) FILTER (WHERE target = '{t}') AS {t}" for t in LEVEL_COLUMNS)}
      FROM w GROUP BY content),
g AS (SELECT content, min(id) AS id, count(*) AS rows,
             CASE WHEN bool_or(split = 'test') THEN 'test' WHEN bool_or(split = 'dev') THEN 'dev' ELSE 'train' END AS split
      FROM v GROUP BY content)
SELECT id, content, individual, groups, religion, race, politics, split, rows, disputed FROM g JOIN p USING (content)
"""
