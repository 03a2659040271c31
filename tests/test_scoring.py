"""Rescoring, a user's own model, cleaning steps, live quality and corpus repair on small built tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from hatelens.models.own_model import own_scorer
from hatelens.operators.cleaning import dictionary_entries
from hatelens.plans import corpus, scoring
from hatelens.sources import tables
from hatelens.streaming.chat import score_chat_stream

NOW = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def save(spark, folder, name, rows):
    spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))


def keyword_model():
    """Hate against a race where the text has the word bad, else no target."""
    def predict(texts):
        scores = np.tile([1.0, 0, 0, 0], (len(texts), 5))
        scores[["bad" in text.split() for text in texts], 12:16] = [0, 0, 0.5, 0.5]
        return scores
    return predict


def test_own_model_scores_tables_and_streams_alike(spark, tmp_path):
    entries = dictionary_entries(slang=spark.createDataFrame([("bd", "bad")], "slang string, expansion string"))
    score = own_scorer(keyword_model, entries)
    # Made-up chat items.
    messages = ["bd one", "good", None, "bad", "bd one", "", "Bad"]
    expected = {"0": ["race#offensive"], "1": [], "2": None, "3": ["race#offensive"], "4": ["race#offensive"], "5": [], "6": []}
    rows = [("youtube", "c", str(i), "textMessage", 0, NOW, ("u", "n", None), m) for i, m in enumerate(messages)]
    save(spark, tmp_path, "chat_items", rows)
    for _ in range(2):  # the second run continues and finds nothing new
        found = score_chat_stream(spark, str(tmp_path), out_dir=str(tmp_path / "out"), score=score).collect()
        assert {r.item_id: r.labels for r in found} == expected and len(found) == len(messages)
    static = score(spark.createDataFrame([(m,) for m in messages], "content string")).collect()
    assert sorted(r.levels[3] for r in static) == [0, 0, 0, 0, 2, 2, 2]


def test_latest_valid_rating_counts(spark, tmp_path):
    # Made-up chat items and ratings.
    later = NOW + dt.timedelta(minutes=5)
    save(spark, tmp_path, "chat_items", [
        ("youtube", "c", "a", "textMessage", 0, later, ("u", "n", None), "second"), ("youtube", "c", "a", "textMessage", 0, NOW, ("u", "n", None), "first"),
        ("youtube", "c", "b", "textMessage", 0, NOW, ("u", "n", None), None), ("tiktok", "c", "a", "comment", 0, NOW, ("u", "n", None), "other")])
    save(spark, tmp_path, "chat_ratings", [
        (1, "youtube", "a", 1, 0, 0, 0, 0, "train"), (2, "youtube", "a", 3, 0, 0, 0, 0, "test"), (3, "youtube", "a", 9, 0, 0, 0, 0, "test"),
        (4, "youtube", "b", 1, 0, 0, 0, 0, "test"), (5, "youtube", "gone", 1, 0, 0, 0, 0, "test")])
    assert [tuple(r) for r in scoring.rated_items(spark, str(tmp_path)).collect()] == [
        ("youtube", "a", "textMessage", "first", [3, 0, 0, 0, 0], "test")]


def test_repaired_corpus_is_stable(spark, tmp_path):
    rows = [(5, "é", 1, 0, 0, 0, 3, "train"), (3, "é", 2, 0, 0, 0, 3, "dev"), (9, "é", 1, 0, 0, 0, 0, "train"), (4, "E", 0, 0, 0, 0, 0, "train"),
            (6, "tie", 1, 0, 0, 0, 0, "test"), (7, "tie", 2, 0, 0, 0, 0, "train"), (8, "", 1, 0, 0, 0, 0, "test"), (1, "é", 9, 0, 0, 0, 0, "test")]
    save(spark, tmp_path, "annotated_comments", rows)
    expected = {(3, "é", 1, 0, 0, 0, 3, "dev", 3, True), (4, "E", 0, 0, 0, 0, 0, "train", 1, False), (6, "tie", 2, 0, 0, 0, 0, "test", 2, True)}
    repaired = corpus.repair_corpus_splits(spark, str(tmp_path))
    assert {tuple(r) for r in repaired.collect()} == expected
    (tmp_path / "again").mkdir()
    repaired.select(*tables.CORPUS_SCHEMA.names).write.parquet(str(tmp_path / "again" / "annotated_comments.parquet"))
    again = corpus.repair_corpus_splits(spark, str(tmp_path / "again"))
    assert {tuple(r)[:8] for r in again.collect()} == {row[:8] for row in expected} and again.where(F.col("disputed")).count() == 0
