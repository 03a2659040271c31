"""Golden metric values on four hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hatelens.functions import labels as L
from hatelens.functions import metrics as M

ROWS = [([2, 1, 0, 2, 1], [2, 2, 0, 2, 1]), ([0, 0, 0, 0, 0], [0, 0, 0, 0, 0]),
        ([3, 2, 0, 0, 0], [3, 0, 0, 0, 0]), ([1, 0, 0, 0, 0], [1, 3, 0, 0, 0])]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "pred array<int>, gold array<int>")


def test_row_scores(rows):
    s = M.level_scores(F.col("pred"), F.col("gold"))
    got = [tuple(round(x, 6) for x in r) for r in rows.select(s["precision"], s["recall"], s["f1"]).collect()]
    assert got == [(0.75, 0.75, 0.75), (0.0, 0.0, 0.0), (0.5, 1.0, 0.666667), (1.0, 0.5, 0.666667)]


def test_means_and_corpus_f1(rows):
    s = M.level_scores(F.col("pred"), F.col("gold"))
    r = rows.agg(F.avg(s["precision"]).alias("p"), F.avg(s["recall"]).alias("r")).first()
    f1 = rows.sparkSession.range(1).select(M.harmonic_mean(F.lit(r["p"]), F.lit(r["r"]))).first()[0]
    assert (r["p"], r["r"], f1) == (0.5625, 0.5625, 0.5625)


def test_target_only(rows):
    s = M.level_scores(L.presence(F.col("pred")), L.presence(F.col("gold")))
    r = rows.agg(F.avg(s["precision"]), F.avg(s["recall"])).first()
    assert (r[0], r[1]) == (0.625, 0.625)


def test_bit_metrics(rows):
    s = M.bit_scores(L.multi_hot(F.col("pred")), L.multi_hot(F.col("gold")))
    r = rows.agg(F.avg(s["f1"]), F.avg(s["jaccard"]), F.avg(s["exact"])).first()
    assert round(r[0], 6) == 0.520833 and round(r[1], 6) == 0.4 and r[2] == 0.25


def test_bce_clips_probabilities(spark):
    df = spark.createDataFrame([([0.0, 1.0, 0.5], [1, 0, 1])], "p array<double>, y array<int>")
    t = df.select(M.bce_terms(F.col("p"), F.col("y")).alias("t")).first()["t"]
    assert t["n"] == 3 and t["hits"] == 0
    assert 2 * 16.1 < t["loss_sum"] < 2 * 16.2 + 1
