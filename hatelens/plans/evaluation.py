"""Evaluation jobs over saved model outputs (``model_scores``) and the gold corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.functions import labels as L
from hatelens.functions import metrics as M
from hatelens.labels import TARGETS
from hatelens.operators import evaluation as E
from hatelens.sources import tables

KEYS = ["run_id", "epoch", "split"]

# Shared SQL: gold rows, agreed five-head predictions decoded by arg-max, and
# fifteen-bit predictions of both runs.
_GOLD_SQL = """
gold AS (
  SELECT id, split, [individual, groups, religion, race, politics] AS g FROM annotated_comments
  WHERE individual BETWEEN 0 AND 3 AND groups BETWEEN 0 AND 3 AND religion BETWEEN 0 AND 3
    AND race BETWEEN 0 AND 3 AND politics BETWEEN 0 AND 3)"""


def _agreed_sql(name: str, run: str, size: int) -> str:
    return f"""
{name}_rows AS (
  SELECT DISTINCT run_id, epoch, id, scores FROM model_scores
  WHERE run_id = '{run}' AND len(scores) = {size} AND list_count(scores) = {size}),
{name} AS (
  SELECT run_id, epoch, id, any_value(scores) AS scores FROM {name}_rows GROUP BY ALL HAVING count(*) = 1)"""


_ARGMAX_SQL = ("list_transform(range(5), lambda t: (list_position(scores[t * 4 + 1:t * 4 + 4], "
               "list_max(scores[t * 4 + 1:t * 4 + 4])) - 1)::INT)")
_MULTI_HOT = "flatten(list_transform({x}, lambda v: list_transform([1, 2, 3], lambda l: (v = l)::INT)))"
_ONE_HOT = "flatten(list_transform({x}, lambda v: list_transform([0, 1, 2, 3], lambda l: (v = l)::INT)))"

FIVE_HEAD_CTE = f"""WITH {_GOLD_SQL},{_agreed_sql('five', 'five_head_a', 20)},
pred AS (
  SELECT five.run_id, five.epoch, five.id, gold.split, gold.g, five.scores, {_ARGMAX_SQL} AS p
  FROM five JOIN gold USING (id)),
terms AS (
  SELECT *, len(list_filter(range(1, 6), lambda i: p[i] <> 0 AND p[i] = g[i])) AS h,
         len(list_filter(p, lambda x: x <> 0)) AS np, len(list_filter(g, lambda x: x <> 0)) AS ng,
         len(list_filter(range(1, 6), lambda i: p[i] > 0 AND g[i] > 0)) AS th
  FROM pred),
rowm AS (
  SELECT *, CASE WHEN np = 0 THEN 0.0 ELSE h / np END AS prec, CASE WHEN ng = 0 THEN 0.0 ELSE h / ng END AS rec,
         CASE WHEN np + ng = 0 THEN 0.0 ELSE 2.0 * h / (np + ng) END AS f1r,
         CASE WHEN np = 0 THEN 0.0 ELSE th / np END AS tprec, CASE WHEN ng = 0 THEN 0.0 ELSE th / ng END AS trec
  FROM terms)
"""

BITS_CTE = f"""WITH {_GOLD_SQL},{_agreed_sql('five', 'five_head_a', 20)},{_agreed_sql('sig', 'sigmoid15_b', 15)},
bits AS (
  SELECT five.run_id, five.epoch, five.id, gold.split,
         {_MULTI_HOT.format(x='(' + _ARGMAX_SQL + ')')} AS pb, {_MULTI_HOT.format(x='gold.g')} AS gb
  FROM five JOIN gold USING (id)
  UNION ALL
  SELECT sig.run_id, sig.epoch, sig.id, gold.split, list_transform(scores, lambda s: (s >= 0.5)::INT) AS pb,
         {_MULTI_HOT.format(x='gold.g')} AS gb
  FROM sig JOIN gold USING (id)),
bt AS (
  SELECT *, len(list_filter(range(1, 16), lambda i: pb[i] = 1 AND gb[i] = 1)) AS h,
         list_sum(pb) AS np, list_sum(gb) AS ng, (pb = gb)::INT AS ex
  FROM bits)
"""


def argmax_decode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-head scores decoded to the highest-scoring level per target (lowest on ties)."""
    agreed = E.agreed_scores(tables.model_scores(spark, data_dir), E.FIVE_HEAD_RUN, E.FIVE_HEAD_SIZE)
    return agreed.select("run_id", "epoch", "id", L.argmax_levels(F.col("scores")).alias("levels"))


ARGMAX_DECODE_LEVELS_SQL = f"""WITH {_agreed_sql('five', 'five_head_a', 20)[1:]}
SELECT run_id, epoch, id, {_ARGMAX_SQL} AS levels FROM five
"""


def threshold_decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-output scores decoded to bits at 0.5 (0.5 gives 1)."""
    agreed = E.agreed_scores(tables.model_scores(spark, data_dir), E.SIGMOID_RUN, E.SIGMOID_SIZE)
    return agreed.select("run_id", "epoch", "id", L.threshold_bits(F.col("scores")).alias("bits"))


THRESHOLD_DECODE_LABELS_SQL = f"""WITH {_agreed_sql('sig', 'sigmoid15_b', 15)[1:]}
SELECT run_id, epoch, id, list_transform(scores, lambda s: (s >= 0.5)::INT) AS bits FROM sig
"""


def _five_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.five_head_predictions(tables.model_scores(spark, data_dir), tables.corpus(spark, data_dir))


def row_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of each evaluated comment's predicted levels."""
    s = M.level_scores(F.col("pred"), F.col("gold"))
    return _five_head(spark, data_dir).select(
        "run_id", "epoch", "id", s["precision"].alias("precision"), s["recall"].alias("recall"),
        s["f1"].alias("f1"))


ROW_SCORES_SQL = FIVE_HEAD_CTE + "SELECT run_id, epoch, id, prec AS precision, rec AS recall, f1r AS f1 FROM rowm"


def mean_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean row precision and recall per checkpoint and split."""
    return _five_head(spark, data_dir).groupBy(*KEYS).agg(*E.level_means())


MEAN_PRECISION_RECALL_SQL = FIVE_HEAD_CTE + """
SELECT run_id, epoch, split, count(*) AS rows, avg(prec) AS precision, avg(rec) AS recall FROM rowm GROUP BY ALL
"""


def corpus_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonic mean of mean precision and mean recall per checkpoint and split."""
    means = _five_head(spark, data_dir).groupBy(*KEYS).agg(*E.level_means())
    return means.select(*KEYS, M.harmonic_mean(F.col("precision"), F.col("recall")).alias("f1"))


CORPUS_F1_SQL = FIVE_HEAD_CTE + """
SELECT run_id, epoch, split, CASE WHEN avg(prec) + avg(rec) = 0 THEN 0.0
       ELSE 2 * avg(prec) * avg(rec) / (avg(prec) + avg(rec)) END AS f1 FROM rowm GROUP BY ALL
"""


def target_only_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision, recall and corpus F1 after mapping levels to target presence."""
    means = _five_head(spark, data_dir).groupBy(*KEYS).agg(*E.level_means(presence_only=True))
    return means.select(*KEYS, "precision", "recall",
                        M.harmonic_mean(F.col("precision"), F.col("recall")).alias("f1"))


TARGET_ONLY_SCORES_SQL = FIVE_HEAD_CTE + """
SELECT run_id, epoch, split, avg(tprec) AS precision, avg(trec) AS recall,
       CASE WHEN avg(tprec) + avg(trec) = 0 THEN 0.0
       ELSE 2 * avg(tprec) * avg(trec) / (avg(tprec) + avg(trec)) END AS f1 FROM rowm GROUP BY ALL
"""


def _bit_means(spark: SparkSession, data_dir: str) -> DataFrame:
    bits = E.bit_predictions(tables.model_scores(spark, data_dir), tables.corpus(spark, data_dir))
    s = M.bit_scores(F.col("pred_bits"), F.col("gold_bits"))
    return bits.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"), F.avg(s["exact"]).alias("exact_match"),
                                   F.avg(s["jaccard"]).alias("jaccard"), F.avg(s["f1"]).alias("sample_f1"))


def exact_match_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose fifteen predicted bits all equal the gold bits."""
    return _bit_means(spark, data_dir).select(*KEYS, "rows", "exact_match")


EXACT_MATCH_RATIO_SQL = BITS_CTE + "SELECT run_id, epoch, split, count(*) AS rows, avg(ex) AS exact_match FROM bt GROUP BY ALL"


def jaccard_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Jaccard similarity of predicted and gold fifteen-bit sets."""
    return _bit_means(spark, data_dir).select(*KEYS, "jaccard")


JACCARD_ACCURACY_SQL = BITS_CTE + """
SELECT run_id, epoch, split, avg(CASE WHEN np + ng - h = 0 THEN 0.0 ELSE h / (np + ng - h) END) AS jaccard
FROM bt GROUP BY ALL
"""


def sample_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-row F1 of predicted and gold fifteen-bit sets, as a fraction."""
    return _bit_means(spark, data_dir).select(*KEYS, "sample_f1")


SAMPLE_F1_SQL = BITS_CTE + """
SELECT run_id, epoch, split, avg(CASE WHEN np + ng = 0 THEN 0.0 ELSE 2.0 * h / (np + ng) END) AS sample_f1
FROM bt GROUP BY ALL
"""


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per target and level 0-3, zero support included."""
    counts = E.per_class_counts(_five_head(spark, data_dir), KEYS)
    precision = M.safe_ratio(F.col("tp"), F.col("predicted"))
    recall = M.safe_ratio(F.col("tp"), F.col("support"))
    return counts.select(*KEYS, "target", F.col("level").cast("int"), F.col("support").cast("long"),
                         precision.alias("precision"), recall.alias("recall"),
                         M.harmonic_mean(precision, recall).alias("f1"))


PER_CLASS_REPORT_SQL = FIVE_HEAD_CTE + """,
groups_ AS (SELECT DISTINCT run_id, epoch, split FROM pred),
cells AS (
  SELECT g.run_id, g.epoch, g.split, t.target, t.ti, l.level
  FROM groups_ g CROSS JOIN (VALUES ('individual', 1), ('groups', 2), ('religion', 3), ('race', 4), ('politics', 5)) t(target, ti)
  CROSS JOIN (SELECT range::INT AS level FROM range(0, 4)) l),
c AS (
  SELECT c.run_id, c.epoch, c.split, c.target, c.level,
         count(*) FILTER (WHERE p.g[c.ti] = c.level) AS support,
         count(*) FILTER (WHERE p.p[c.ti] = c.level) AS predicted,
         count(*) FILTER (WHERE p.g[c.ti] = c.level AND p.p[c.ti] = c.level) AS tp
  FROM cells c JOIN pred p ON p.run_id = c.run_id AND p.epoch = c.epoch AND p.split = c.split
  GROUP BY ALL),
m AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS pr,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS rc FROM c)
SELECT run_id, epoch, split, target, level, support, pr AS precision, rc AS recall,
       CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1 FROM m
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per target, gold level and predicted level, for each checkpoint and split."""
    pairs = F.transform(F.sequence(F.lit(0), F.lit(len(TARGETS) - 1)), lambda t: F.struct(
        F.element_at(F.array(*[F.lit(x) for x in TARGETS]), t + 1).alias("target"),
        F.get(F.col("gold"), t).alias("gold_level"), F.get(F.col("pred"), t).alias("pred_level")))
    exploded = _five_head(spark, data_dir).select(*KEYS, F.inline(pairs))
    return exploded.groupBy(*KEYS, "target", "gold_level", "pred_level").agg(F.count(F.lit(1)).alias("rows"))


CONFUSION_COUNTS_SQL = FIVE_HEAD_CTE + """,
x AS (SELECT run_id, epoch, split, unnest(['individual', 'groups', 'religion', 'race', 'politics']) AS target,
             unnest(g) AS gold_level, unnest(p) AS pred_level FROM pred)
SELECT run_id, epoch, split, target, gold_level, pred_level, count(*) AS rows FROM x GROUP BY ALL
"""


def loss_and_bit_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped binary cross-entropy and bit accuracy per checkpoint and split."""
    df = E.probability_targets(tables.model_scores(spark, data_dir), tables.corpus(spark, data_dir))
    return df.groupBy(*KEYS).agg(*E.loss_aggregates())


_LOSS_TERMS = """
  list_sum(list_transform(range(1, len(scores) + 1), lambda i:
    -(y[i] * ln(least(greatest(scores[i], 1e-7), 1 - 1e-7))
      + (1 - y[i]) * ln(1 - least(greatest(scores[i], 1e-7), 1 - 1e-7))))) AS ls,
  len(list_filter(range(1, len(scores) + 1), lambda i: (scores[i] > 0.5)::INT = y[i])) AS hits,
  len(scores) AS n"""

LOSS_AND_BIT_ACCURACY_SQL = f"""WITH {_GOLD_SQL},{_agreed_sql('five', 'five_head_a', 20)},{_agreed_sql('sig', 'sigmoid15_b', 15)},
probs AS (
  SELECT five.run_id, five.epoch, gold.split, five.scores, {_ONE_HOT.format(x='gold.g')} AS y FROM five JOIN gold USING (id)
  UNION ALL
  SELECT sig.run_id, sig.epoch, gold.split, sig.scores, {_MULTI_HOT.format(x='gold.g')} AS y FROM sig JOIN gold USING (id)),
t AS (SELECT run_id, epoch, split, {_LOSS_TERMS} FROM probs)
SELECT run_id, epoch, split, sum(ls) / sum(n) AS loss, sum(hits) / sum(n) AS bit_accuracy FROM t GROUP BY ALL
"""


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss, bit accuracy and corpus F1 of the five-head run per saved epoch and split."""
    df = _five_head(spark, data_dir).withColumn("bits", L.one_hot(F.col("gold")))
    agg = df.groupBy("epoch", "split").agg(*E.loss_aggregates(), *E.level_means()[1:])
    return agg.select("epoch", "split", "loss", "bit_accuracy",
                      M.harmonic_mean(F.col("precision"), F.col("recall")).alias("f1"))


LEARNING_CURVE_SQL = FIVE_HEAD_CTE + f""",
t AS (SELECT epoch, split, prec, rec, {_LOSS_TERMS.replace('y[i]', 'yy[i]')}
      FROM (SELECT *, {_ONE_HOT.format(x='g')} AS yy FROM rowm))
SELECT epoch, split, sum(ls) / sum(n) AS loss, sum(hits) / sum(n) AS bit_accuracy,
       CASE WHEN avg(prec) + avg(rec) = 0 THEN 0.0 ELSE 2 * avg(prec) * avg(rec) / (avg(prec) + avg(rec)) END AS f1
FROM t GROUP BY ALL
"""


CALIBRATION_BINS = 10


def model_score_calibration(spark: SparkSession, data_dir: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Reliability table of the five-head run's scores per checkpoint, target and level.

    Each of a row's twenty scores falls in one of ``bins`` equal-width bins
    (a score of exactly 1 goes in the last). Per bin: scores in it, their mean,
    and the observed rate of the gold level being that level. A well
    calibrated model has mean score close to the observed rate.
    """
    df = _five_head(spark, data_dir)
    cells = F.transform(F.sequence(F.lit(0), F.lit(E.FIVE_HEAD_SIZE - 1)), lambda i: F.struct(
        F.element_at(F.array(*[F.lit(t) for t in TARGETS]), F.floor(i / 4).cast("int") + 1).alias("target"),
        (i % 4).cast("int").alias("level"),
        F.get(F.col("scores"), i).alias("score"),
        (F.get(F.col("gold"), F.floor(i / 4).cast("int")) == (i % 4)).cast("int").alias("hit")))
    points = df.select("run_id", "epoch", F.inline(cells)).withColumn(
        "bin", F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int"))
    return points.groupBy("run_id", "epoch", "target", "level", "bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"), F.avg("hit").alias("observed_rate"))


MODEL_SCORE_CALIBRATION_SQL = FIVE_HEAD_CTE + """,
x AS (SELECT run_id, epoch, unnest(range(20)) AS i, unnest(scores) AS score, g FROM pred)
SELECT run_id, epoch, ['individual', 'groups', 'religion', 'race', 'politics'][i // 4 + 1] AS target,
       (i % 4)::INT AS level, least(floor(score * 10), 9)::INT AS bin, count(*) AS rows,
       avg(score) AS mean_score, avg((g[i // 4 + 1] = i % 4)::INT) AS observed_rate
FROM x GROUP BY ALL
"""


def suspect_gold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose gold level the newest five-head checkpoint confidently contradicts, for annotators to check."""
    return E.suspect_levels(_five_head(spark, data_dir))


SUSPECT_GOLD_LABELS_SQL = FIVE_HEAD_CTE + """,
cells AS (
  SELECT id, split, t.target, t.ti, l.level, g[t.ti + 1] AS gold, scores[4 * t.ti + l.level + 1] AS score,
         scores[4 * t.ti + g[t.ti + 1] + 1] AS gold_score
  FROM pred, (VALUES ('individual', 0), ('groups', 1), ('religion', 2), ('race', 3), ('politics', 4)) t(target, ti),
       (SELECT range::INT AS level FROM range(0, 4)) l
  WHERE epoch = (SELECT max(epoch) FROM pred)),
bars AS (SELECT target, level, avg(score) AS bar FROM cells WHERE gold = level GROUP BY ALL),
best AS (
  SELECT * FROM cells JOIN bars USING (target, level) WHERE score >= bar - 1e-9
  QUALIFY row_number() OVER (PARTITION BY id, target ORDER BY score DESC, level) = 1)
SELECT id, split, target, gold, level AS suggested, gold_score, score AS suggested_score FROM best WHERE level <> gold
"""


def tune_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per output of the fifteen-output model, the threshold with the best F1 on dev, compared with 0.5 on test."""
    agreed = E.agreed_scores(tables.model_scores(spark, data_dir), E.SIGMOID_RUN, E.SIGMOID_SIZE)
    return E.tuned_thresholds(E.with_gold(agreed, tables.corpus(spark, data_dir)))


TUNE_LABEL_THRESHOLDS_SQL = f"""WITH {_GOLD_SQL},{_agreed_sql('sig', 'sigmoid15_b', 15)},
cells AS (
  SELECT epoch, split, t.target, l.level, scores[3 * t.ti + l.level] AS score, g[t.ti + 1] = l.level AS bit
  FROM sig JOIN gold USING (id),
       (VALUES ('individual', 0), ('groups', 1), ('religion', 2), ('race', 3), ('politics', 4)) t(target, ti),
       (SELECT range::INT AS level FROM range(1, 4)) l),
tried AS (SELECT DISTINCT epoch, target, level, score AS threshold FROM cells WHERE split = 'dev'),
f AS (
  SELECT epoch, target, level, threshold,
         2 * count(*) FILTER (WHERE bit AND score >= threshold)
           / (count(*) FILTER (WHERE score >= threshold) + count(*) FILTER (WHERE bit)) AS dev_f1
  FROM tried JOIN cells USING (epoch, target, level) WHERE split = 'dev' GROUP BY ALL),
best AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY epoch, target, level ORDER BY dev_f1 DESC, threshold DESC) = 1),
test AS (SELECT * FROM cells WHERE split = 'test')
SELECT b.epoch, b.target, b.level, b.threshold, b.dev_f1,
       coalesce(2 * count(*) FILTER (WHERE bit AND score >= threshold)
         / nullif(count(*) FILTER (WHERE score >= threshold) + count(*) FILTER (WHERE bit), 0), 0) AS test_f1,
       coalesce(2 * count(*) FILTER (WHERE bit AND score >= 0.5)
         / nullif(count(*) FILTER (WHERE score >= 0.5) + count(*) FILTER (WHERE bit), 0), 0) AS test_f1_default
FROM best b LEFT JOIN test USING (epoch, target, level) GROUP BY ALL
"""


def compare_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two saved checkpoints on the comments that both scored, to decide which one to serve.

    A comment brings one F1 per checkpoint, so its pairs are made from a short list in its own row.
    """
    bits = E.bit_predictions(tables.model_scores(spark, data_dir), tables.corpus(spark, data_dir))
    scored = bits.select("id", "split", F.struct(
        "run_id", "epoch", M.bit_scores(F.col("pred_bits"), F.col("gold_bits"))["f1"].alias("f1")).alias("checkpoint"))
    each = scored.groupBy("id", "split").agg(F.array_sort(F.collect_list("checkpoint")).alias("all"))
    pairs = (each.select("split", "all", F.posexplode("all").alias("pos", "a"))
             .select("split", "a", F.explode(F.slice("all", F.col("pos") + 2, F.size("all"))).alias("b")))
    better, worse = F.col("a.f1") > F.col("b.f1"), F.col("a.f1") < F.col("b.f1")
    return pairs.groupBy("split", F.col("a.run_id").alias("run_a"), F.col("a.epoch").alias("epoch_a"),
                         F.col("b.run_id").alias("run_b"), F.col("b.epoch").alias("epoch_b")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("a.f1").alias("f1_a"), F.avg("b.f1").alias("f1_b"),
        F.count_if(better).alias("a_better"), F.count_if(worse).alias("b_better"),
        (F.stddev_samp(F.col("a.f1") - F.col("b.f1")) / F.sqrt(F.count(F.lit(1)))).alias("diff_stderr"))


COMPARE_CHECKPOINTS_SQL = BITS_CTE + """,
s AS (SELECT run_id, epoch, id, split, CASE WHEN np + ng = 0 THEN 0.0 ELSE 2.0 * h / (np + ng) END AS f1 FROM bt)
SELECT a.split, a.run_id AS run_a, a.epoch AS epoch_a, b.run_id AS run_b, b.epoch AS epoch_b, count(*) AS rows,
       avg(a.f1) AS f1_a, avg(b.f1) AS f1_b, count(*) FILTER (WHERE a.f1 > b.f1) AS a_better,
       count(*) FILTER (WHERE a.f1 < b.f1) AS b_better, stddev_samp(a.f1 - b.f1) / sqrt(count(*)) AS diff_stderr
FROM s a JOIN s b ON a.id = b.id AND (a.run_id, a.epoch) < (b.run_id, b.epoch) GROUP BY ALL
"""
