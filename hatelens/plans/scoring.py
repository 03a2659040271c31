"""What models and cleaning steps are worth: rescoring the archive, live quality, retraining and ablation."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hatelens.functions import labels as L
from hatelens.functions import metrics as M
from hatelens.functions.labels import level_vector, valid_levels
from hatelens.functions.text import whitespace_split
from hatelens.labels import LEVEL_NAMES, TARGETS
from hatelens.models import level_heads as H
from hatelens.models import registry
from hatelens.operators.cleaning import expanded, kept, segmented, with_words
from hatelens.operators.corpus import valid_corpus
from hatelens.operators.evaluation import level_means
from hatelens.plans.models import _dicts as saved_dictionaries
from hatelens.plans.models import level_heads_model
from hatelens.session import work_dir
from hatelens.sources import records as R
from hatelens.sources import tables
from hatelens.sources.sinks import output_path, write_parquet

RETRAINED = "level_heads_with_live_ratings"

#: Position of the hate level.
HATE = LEVEL_NAMES.index("hate") + 1


def ordered_labels(predict: F.Column) -> F.Column:
    """The known labels of a record as target#level, each once, by target and level; null without a list of labels."""
    known = F.transform(R.record_labels(predict), lambda x: F.concat_ws("#", x["target"], x["level"]))
    every = F.array(*[F.lit(f"{target}#{level}") for target in TARGETS for level in LEVEL_NAMES])
    return F.when(predict.isNotNull(), R.computed_once(known, lambda found: F.filter(every, lambda label: F.array_contains(found, label))))


def rescore_archived_records(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """New labels of every archived chat record beside its old ones, written as a table.

    The saved five-head model scores each distinct message once. Records without a message are left out.
    """
    decoded = R.decode_records(R.distinct_records(tables.topic_records(spark, data_dir))).where("message IS NOT NULL").select(
        "topic", "partition", "offset", "message", ordered_labels(F.col("predict")).alias("old_labels"))
    records = write_parquet(decoded, work_dir(spark, "decoded_messages"))  # read twice below
    messages = records.select(F.col("message").alias("content")).distinct()
    scored = H.score_levels(level_heads_model(spark, data_dir, model_dir), messages).select(
        F.col("content").alias("message"), L.render_labels(F.col("levels")).alias("new_labels"))
    compared = records.join(scored, "message").select(
        "topic", "partition", "offset", "old_labels", "new_labels", (F.col("old_labels") != F.col("new_labels")).alias("changed"))
    return write_parquet(compared, output_path(spark, "rescore_archived_records", "rescored", out_dir))


def level_scores(scored: DataFrame, by: list[str]) -> DataFrame:
    """Rows, mean precision and recall and their harmonic mean of ``levels`` against ``gold``."""
    return scored.groupBy(*by).agg(*level_means("levels", "gold")).select(
        *by, F.col("rows").cast("long"), "precision", "recall", M.harmonic_mean(F.col("precision"), F.col("recall")).alias("f1"))


def cleaning_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaning step does for the five-head model: trained on raw text and after each step.

    All four models get the same features of white-space separated words, settings and rows.
    """
    valid = valid_corpus(tables.corpus(spark, data_dir))
    words = with_words(valid, "content", "words", saved_dictionaries(spark, data_dir))
    stages = {"raw": whitespace_split(F.col("content")), "segmented": segmented("words"), "expanded": expanded("words"), "cleaned": kept("words")}
    texts = write_parquet(words.select("split", "levels", *[tokens.alias(stage) for stage, tokens in stages.items()]),
                          work_dir(spark, "ablation_texts"))
    reports = []
    for stage in stages:
        rows = texts.select("split", "levels", F.col(stage).alias("content"))
        _, *features = H.featurizer(None)
        train = H.level_training_frame(rows.where("split = 'train'")).withColumnRenamed("content", "tokens")
        model = H.fit_token_heads(train, features, [H.level_head(target) for target in TARGETS])
        held_out = rows.where("split IN ('dev', 'test')").select("split", F.col("content").alias("tokens"), F.col("levels").alias("gold"))
        reports.append(level_scores(H.score_levels(model, held_out), ["split"]).select(F.lit(stage).alias("stage"), "*"))
    return reduce(DataFrame.unionByName, reports)


def rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat items with the levels of their latest valid rating: platform, event_type, item_id, content, gold and split.

    Of an item's copies, the earliest received counts, then the one with the smallest message. Items without a message are left out.
    """
    keys = ["platform", "item_id"]
    latest = (tables.chat_ratings(spark, data_dir).where(valid_levels()).groupBy(*keys)
              .agg(F.max_by(F.struct(level_vector().alias("gold"), "split"), "rating_id").alias("rating")))
    order = Window.partitionBy(*keys).orderBy("received_at", F.col("message").asc_nulls_last())
    items = tables.chat_items(spark, data_dir).withColumn("copy", F.row_number().over(order)).where("copy = 1 AND message IS NOT NULL")
    return items.join(latest, keys).select(*keys, "event_type", F.col("message").alias("content"), "rating.gold", "rating.split")


def live_scoring_quality(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """How well the saved five-head model scores live chat, per platform, and how much hate it finds or wrongly reports."""
    rated = rated_items(spark, data_dir).where("platform = 'youtube' OR (platform = 'tiktok' AND event_type = 'comment')")
    scored = write_parquet(H.score_levels(level_heads_model(spark, data_dir, model_dir), rated).select("platform", "levels", "gold"),
                           work_dir(spark, "live_scores"))
    hated, reported = F.array_contains("gold", HATE), F.array_contains("levels", HATE)
    hate = scored.groupBy("platform").agg(F.count_if(hated).alias("hate_items"), F.count_if(hated & reported).alias("hate_found"),
                                          F.count_if(~hated & reported).alias("false_alarms"))
    return level_scores(scored, ["platform"]).join(hate, "platform")


def retrain_on_live_ratings(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Whether rated live chat makes the five-head model better on live chat without harm to the corpus.

    Trains on the corpus alone and with the rated items, tests both on either kind, and saves the second model.
    """
    corpus = valid_corpus(tables.corpus(spark, data_dir)).select("content", "levels", "split", F.lit("corpus").alias("tested_on"))
    live = rated_items(spark, data_dir).select("content", F.col("gold").alias("levels"), "split", F.lit("live").alias("tested_on"))
    cleaner, *features = H.featurizer(saved_dictionaries(spark, data_dir))
    # Both models train and are tested on the same texts, so each is cleaned once for all.
    rows = H.cleaned(cleaner, write_parquet(corpus.unionByName(live), work_dir(spark, "corpus_and_live")))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'").withColumnRenamed("levels", "gold")
    models = {name: H.fit_token_heads(H.level_training_frame(part, "tokens"), features, [H.level_head(target) for target in TARGETS])
              for name, part in {"corpus": train.where("tested_on = 'corpus'"), "corpus_and_live": train}.items()}
    registry.save(PipelineModel(stages=[cleaner, *models["corpus_and_live"].stages]),
                  model_dir or registry.new_model_dir(spark, data_dir, RETRAINED))
    return reduce(DataFrame.unionByName, [
        level_scores(H.score_levels(model, test), ["tested_on"]).select(F.lit(name).alias("trained_on"), "*") for name, model in models.items()])
