"""Evaluation of saved model outputs against the gold corpus levels.

Saved outputs may hold exact repeats (counted once) and keys whose repeated
arrays disagree (left out). Both checks and the join to the gold rows share
one hash partitioning on ``id``: a clustering on ``id`` also satisfies the
distinct over ``(run_id, epoch, id, scores)`` and the window over
``(run_id, epoch, id)``, so only the gold side is shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hatelens.functions import labels as L
from hatelens.functions import metrics as M
from hatelens.labels import N_LEVELS, TARGETS
from hatelens.operators.corpus import valid_corpus

FIVE_HEAD_RUN = "five_head_a"
SIGMOID_RUN = "sigmoid15_b"
FIVE_HEAD_SIZE = len(TARGETS) * N_LEVELS
SIGMOID_SIZE = len(TARGETS) * (N_LEVELS - 1)


def agreed_scores(model_scores: DataFrame, run_id: str, size: int) -> DataFrame:
    """One row per ``(run_id, epoch, id)`` whose complete score arrays all agree.

    Rows must hold exactly ``size`` non-null scores. Exact repeats count once;
    a key with two different arrays is dropped.
    """
    rows = (model_scores
            .filter((F.col("run_id") == run_id) & L.complete_scores(F.col("scores"), size))
            .select("run_id", "epoch", "id", "scores")
            .repartition("id")
            .distinct())
    per_key = Window.partitionBy("run_id", "epoch", "id")
    return (rows.withColumn("_arrays", F.count(F.lit(1)).over(per_key))
            .filter(F.col("_arrays") == 1).drop("_arrays"))


def with_gold(scores: DataFrame, corpus: DataFrame) -> DataFrame:
    """Attach ``split`` and gold ``gold`` levels of valid corpus rows; others drop out."""
    gold = valid_corpus(corpus).select("id", "split", F.col("levels").alias("gold"))
    return scores.join(gold, "id")


def five_head_predictions(model_scores: DataFrame, corpus: DataFrame) -> DataFrame:
    """``run_id, epoch, id, split, gold, scores, pred`` for the five-head run."""
    agreed = agreed_scores(model_scores, FIVE_HEAD_RUN, FIVE_HEAD_SIZE)
    return with_gold(agreed, corpus).withColumn("pred", L.argmax_levels(F.col("scores")))


def bit_predictions(model_scores: DataFrame, corpus: DataFrame) -> DataFrame:
    """Fifteen predicted and gold bits for both runs.

    The five-head run is decoded by arg-max and re-encoded as fifteen bits; the
    fifteen-output run is thresholded at 0.5.
    """
    five = five_head_predictions(model_scores, corpus).select(
        "run_id", "epoch", "id", "split", L.multi_hot(F.col("pred")).alias("pred_bits"),
        L.multi_hot(F.col("gold")).alias("gold_bits"))
    sig = with_gold(agreed_scores(model_scores, SIGMOID_RUN, SIGMOID_SIZE), corpus).select(
        "run_id", "epoch", "id", "split", L.threshold_bits(F.col("scores")).alias("pred_bits"),
        L.multi_hot(F.col("gold")).alias("gold_bits"))
    return five.unionByName(sig)


def probability_targets(model_scores: DataFrame, corpus: DataFrame) -> DataFrame:
    """Scores and the gold bits they predict, for both runs.

    Five-head scores face the twenty one-hot gold bits; fifteen-output scores
    face the fifteen multi-hot gold bits.
    """
    five = with_gold(agreed_scores(model_scores, FIVE_HEAD_RUN, FIVE_HEAD_SIZE), corpus).select(
        "run_id", "epoch", "id", "split", "scores", L.one_hot(F.col("gold")).alias("bits"))
    sig = with_gold(agreed_scores(model_scores, SIGMOID_RUN, SIGMOID_SIZE), corpus).select(
        "run_id", "epoch", "id", "split", "scores", L.multi_hot(F.col("gold")).alias("bits"))
    return five.unionByName(sig)


def level_means(pred_col: str = "pred", gold_col: str = "gold", presence_only: bool = False):
    """Aggregations: rows, mean precision and mean recall of level vectors."""
    pred, gold = F.col(pred_col), F.col(gold_col)
    if presence_only:
        pred, gold = L.presence(pred), L.presence(gold)
    s = M.level_scores(pred, gold)
    return [F.count(F.lit(1)).alias("rows"), F.avg(s["precision"]).alias("precision"),
            F.avg(s["recall"]).alias("recall")]


def loss_aggregates(scores_col: str = "scores", bits_col: str = "bits"):
    """Aggregations: mean clipped cross-entropy and bit accuracy over all positions."""
    t = M.bce_terms(F.col(scores_col), F.col(bits_col))
    n = F.sum(t["n"])
    return [(F.sum(t["loss_sum"]) / n).alias("loss"), (F.sum(t["hits"]) / n).alias("bit_accuracy")]


def per_class_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Support, true positives and predicted counts per target and level 0-3.

    One aggregation with conditional counts per (target, level), then the small
    per-group row is unpivoted, so every level appears even with zero support.
    """
    aggs = []
    for t in range(len(TARGETS)):
        g = F.element_at("gold", t + 1)
        p = F.element_at("pred", t + 1)
        for lv in range(N_LEVELS):
            aggs += [F.count_if(g == lv).alias(f"s_{t}_{lv}"), F.count_if(p == lv).alias(f"p_{t}_{lv}"),
                     F.count_if((g == lv) & (p == lv)).alias(f"tp_{t}_{lv}")]
    grouped = df.groupBy(*keys).agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(TARGETS[t]).alias("target"), F.lit(lv).alias("level"),
                 F.col(f"s_{t}_{lv}").alias("support"), F.col(f"p_{t}_{lv}").alias("predicted"),
                 F.col(f"tp_{t}_{lv}").alias("tp"))
        for t in range(len(TARGETS)) for lv in range(N_LEVELS)])
    return grouped.select(*keys, F.inline(cells))


def suspect_levels(rows: DataFrame) -> DataFrame:
    """Gold levels that the newest checkpoint of ``rows`` (epoch, id, split, gold, scores) contradicts.

    The bar of a level is its mean score over the comments whose gold level it is. Of the levels that
    reach their bar, the one with the highest score is suggested, the lowest on ties. The bars are a
    single row, which also picks the checkpoint when it is joined.
    """
    cells = [(t, lv, F.get("scores", F.lit(t * N_LEVELS + lv))) for t in range(len(TARGETS)) for lv in range(N_LEVELS)]
    bars = (rows.groupBy("epoch").agg(F.array(*[F.avg(F.when(F.get("gold", F.lit(t)) == lv, score))
                                                for t, lv, score in cells]).alias("bars"))
            .orderBy(F.desc("epoch")).limit(1))

    def best(target: int):
        return F.array_max(F.array(*[
            F.when(score >= F.get("bars", F.lit(t * N_LEVELS + lv)) - 1e-9, F.struct(score.alias("score"), F.lit(-lv).alias("minus")))
            for t, lv, score in cells if t == target]))

    found = rows.join(F.broadcast(bars), "epoch").select("id", "split", F.inline(F.array(*[
        F.struct(F.lit(name).alias("target"), F.get("gold", F.lit(t)).alias("gold"), best(t).alias("best"),
                 F.get("scores", F.lit(t * N_LEVELS) + F.get("gold", F.lit(t))).alias("gold_score"))
        for t, name in enumerate(TARGETS)])))
    return found.where(-F.col("best.minus") != F.col("gold")).select(
        "id", "split", "target", "gold", (-F.col("best.minus")).alias("suggested"), "gold_score",
        F.col("best.score").alias("suggested_score"))


def tuned_thresholds(rows: DataFrame, bins: int = 1024) -> DataFrame:
    """The threshold with the best F1 on dev for each epoch, target and level of the fifteen outputs.

    ``rows`` has epoch, split, gold and scores. Every dev score is tried as a threshold; the highest of
    equally good ones wins. Counts above a score are summed within narrow bins of scores and over the
    bins above, so no task sorts all scores of an output.
    """
    bits = L.multi_hot(F.col("gold"))
    cells = rows.select("epoch", "split", F.inline(F.arrays_zip(F.col("scores").alias("score"), bits.alias("bit"), F.array(
        *[F.struct(F.lit(name).alias("target"), F.lit(lv).alias("level")) for name in TARGETS for lv in range(1, N_LEVELS)]
    ).alias("output")))).select("epoch", "split", "output.*", "score", "bit")
    keys = ["epoch", "target", "level"]

    dev = (cells.where("split = 'dev'").groupBy(*keys, "score").agg(F.count(F.lit(1)).alias("n"), F.sum("bit").alias("hits"))
           .withColumn("bin", F.floor(F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)) * bins)))
    higher = Window.partitionBy(*keys).orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    totals = dev.groupBy(*keys, "bin").agg(F.sum("n").alias("bin_n"), F.sum("hits").alias("bin_hits")).select(
        *keys, "bin", F.coalesce(F.sum("bin_n").over(higher), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("bin_hits").over(higher), F.lit(0)).alias("hits_above"),
        F.sum("bin_hits").over(Window.partitionBy(*keys)).alias("positives"))
    inside = Window.partitionBy(*keys, "bin").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    tried = dev.withColumns({"n": F.sum("n").over(inside), "hits": F.sum("hits").over(inside)}).join(totals, [*keys, "bin"])
    f1 = M.safe_ratio(2 * (F.col("hits") + F.col("hits_above")), F.col("n") + F.col("n_above") + F.col("positives"))
    best = tried.groupBy(*keys).agg(F.max(F.struct(f1.alias("f1"), "score")).alias("best")).select(
        *keys, F.col("best.score").alias("threshold"), F.col("best.f1").alias("dev_f1"))

    def f1_at(threshold):
        predicted = F.col("score") >= threshold
        return M.safe_ratio(2 * F.count_if(predicted & (F.col("bit") == 1)),
                            F.count_if(predicted) + F.count_if(F.col("bit") == 1))

    # Fifteen thresholds a checkpoint, whatever the number of comments.
    test = (cells.where("split = 'test'").join(F.broadcast(best), keys).groupBy(*keys)
            .agg(f1_at(F.col("threshold")).alias("test_f1"), f1_at(F.lit(0.5)).alias("test_f1_default")))
    return best.join(test, keys, "left").fillna(0.0, ["test_f1", "test_f1_default"])
