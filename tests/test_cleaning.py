"""Words of texts by dictionaries that are tables."""

from __future__ import annotations

import re

from hatelens.operators.cleaning import expanded, kept, load_dictionaries, segmented, with_words


def test_only_runs_that_dictionaries_change_are_gathered(spark):
    """The other tokens come from the text itself, so a task holds little of long texts. The words are made up for the test."""
    lexicon = spark.createDataFrame([("a_b", 1), ("a_b_c", 1), ("c_d", 1), ("e", 1)], "word string, freq long")
    slang = spark.createDataFrame([(1, "k", "the e"), (2, "gone", None)], "line_no int, slang string, expansion string")
    stops = spark.createDataFrame([("the",), ("c_d",)], "word string")
    texts = spark.createDataFrame([(1, "a b c d e the k"), (2, "x c d a b x"), (3, None), (4, ""), (5, "gone"), (6, "a b c d e the k")], "id int, content string")
    found = with_words(texts, "content", "words", load_dictionaries(lexicon, slang, stops))
    assert {r.id: (r.s, r.e, r.k) for r in found.select("id", segmented("words").alias("s"), expanded("words").alias("e"), kept("words").alias("k")).collect()} == {
        1: ("a_b_c d e the k".split(), "a_b_c d e the the e".split(), "a_b_c d e e".split()),
        2: ("x c_d a_b x".split(), "x c_d a_b x".split(), "x a_b x".split()),
        3: ([], [], []), 4: ([], [], []), 5: (["gone"], [], []),
        6: ("a_b_c d e the k".split(), "a_b_c d e the the e".split(), "a_b_c d e e".split())}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, .*run#\d+ = word#\d+", plan)
