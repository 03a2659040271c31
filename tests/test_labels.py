"""Golden cases for label layouts, decoders and rendering, on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from hatelens.functions import labels as L
from hatelens.functions.words import pad_right


def one(spark, expr, data, schema):
    return spark.createDataFrame(data, schema).select(expr.alias("r")).collect()


def test_multi_hot_sets_bit_3t_plus_l_minus_1(spark):
    r = one(spark, L.multi_hot(F.col("v")), [([3, 0, 0, 1, 0],)], "v array<int>")[0]["r"]
    assert [i for i, b in enumerate(r) if b] == [2, 9] and len(r) == 15


def test_one_hot_sets_bit_4t_plus_l(spark):
    r = one(spark, L.one_hot(F.col("v")), [([3, 0, 0, 1, 0],)], "v array<int>")[0]["r"]
    assert [i for i, b in enumerate(r) if b] == [3, 4, 8, 13, 16] and len(r) == 20


def test_argmax_lowest_level_wins_ties(spark):
    head = [0.4, 0.4, 0.1, 0.1]
    others = [0.1, 0.2, 0.3, 0.4] * 4
    r = one(spark, L.argmax_levels(F.col("s")), [(head + others,)], "s array<double>")[0]["r"]
    assert r == [0, 3, 3, 3, 3]


def test_argmax_undoes_one_hot(spark):
    rows = [([a, b, c, d, e],) for a in range(4) for b in range(4) for c in (0, 3) for d in (1, 2) for e in (0, 2)]
    df = spark.createDataFrame(rows, "v array<int>")
    back = df.select("v", L.argmax_levels(L.one_hot(F.col("v")).cast("array<double>")).alias("r")).collect()
    assert all(r["v"] == r["r"] for r in back)


def test_threshold_half_gives_one(spark):
    r = one(spark, L.threshold_bits(F.col("s")), [([0.5, 0.499, 0.9],)], "s array<double>")[0]["r"]
    assert r == [1, 0, 1]


def test_presence(spark):
    assert one(spark, L.presence(F.col("v")), [([3, 0, 0, 1, 0],)], "v array<int>")[0]["r"] == [1, 0, 0, 1, 0]


def test_render_labels_skips_absent_targets(spark):
    rows = one(spark, L.render_labels(F.col("v")), [([3, 0, 0, 1, 0],), ([0, 0, 0, 0, 0],)], "v array<int>")
    assert rows[0]["r"] == ["individual#hate", "race#clean"]
    assert rows[1]["r"] == []


def test_parse_label_both_separators_alike(spark):
    data = [("race#clean",), ("race: clean",), ("sports#hate",), ("religon#clean",), ("politic: hate",), ("",),
            ("a#b: c",), ("a: b#c",)]
    rows = {r["l"]: r["p"] for r in spark.createDataFrame(data, "l string")
            .select("l", L.parse_label(F.col("l")).alias("p")).collect()}
    assert (rows["race#clean"]["target"], rows["race#clean"]["level"], rows["race#clean"]["known"]) == \
        (rows["race: clean"]["target"], rows["race: clean"]["level"], True)
    assert not rows["sports#hate"]["known"] and not rows["religon#clean"]["known"]
    assert not rows["politic: hate"]["known"]
    assert rows[""]["separator"] is None and not rows[""]["known"]
    assert rows["a#b: c"]["separator"] == "#" and rows["a: b#c"]["separator"] == ": "


def test_render_then_parse_round_trip(spark):
    rows = [([a, b, 0, d, 3],) for a in range(4) for b in range(4) for d in range(4)]
    df = spark.createDataFrame(rows, "v array<int>").select("v", F.explode_outer(L.render_labels(F.col("v"))).alias("l"))
    parsed = df.filter(F.col("l").isNotNull()).select(L.parse_label(F.col("l"))["known"].alias("k")).collect()
    assert parsed and all(r["k"] for r in parsed)


def test_pad_keeps_last_ids(spark):
    rows = one(spark, pad_right(F.col("v"), 3), [([7],), ([1, 2, 3, 4],), ([],)], "v array<int>")
    assert [r["r"] for r in rows] == [[7, 0, 0], [2, 3, 4], [0, 0, 0]]
