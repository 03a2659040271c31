"""Fill-in-middle texts equal a regular-expression version and give the documents back."""

from __future__ import annotations

import re

import numpy as np

from hatelens.llm.infilling import draws, fill_in_middle, rearranged, restored_text
from hatelens.llm.wavelet import WaveletMatrix

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

# Made up for the test: white space in odd places, marks, wide characters and a long text.
TEXTS = [None, "", " ", "\n\t ", "a", " a", "a ", "a b", "  two  words \n", "one word", "x <S> y", "almost <S y", "<<P", "đã 👍🏽 é",
         "word " * 40_000, "w" * 100_000, " " * 5000, "a\x0bb\x0cc\x1fd"]


def expected(doc_id, text, percent=50):
    text = text or ""
    units = UNIT.findall(text)
    a, b, c, d = draws(doc_id, 42)
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    if not text or c % 100 >= percent or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    form = "spm" if d % 100 < 80 else "psm"
    sizes = len("".join(units[:first])), len("".join(units[first:second]))
    return len(units), form, *sizes, rearranged(text, form, sizes[0], sum(sizes))


def test_texts_equal_the_plain_version_and_are_restored(spark):
    docs = spark.createDataFrame([(i, TEXTS[i % len(TEXTS)], "clash", 1) for i in range(8 * len(TEXTS))],
                                 "doc_id long, text string, output string, n int")
    for percent in (50, 100):
        result = fill_in_middle(docs, percent)
        rows = result.withColumn("restored", restored_text(result.output, result.form)).collect()
        assert len(rows) == docs.count()
        assert {row.form for row in rows} == {"plain", "psm", "spm"}
        for row in rows:
            text = TEXTS[row.doc_id % len(TEXTS)]
            assert tuple(row)[1:6] == expected(row.doc_id, text, percent)
            assert row.restored == (text or "")


def test_repeated_rows_missing_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = fill_in_middle(spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c")], schema), 100).collect()
    assert rows.count(rows[0]) >= 2 and len(rows) == 3
    assert fill_in_middle(spark.createDataFrame([], schema)).count() == 0


def test_wavelet_matrix_counts_like_a_scan():
    values = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix, positions = WaveletMatrix(values, 3), np.arange(1001)
    for value in range(8):
        assert (matrix.rank(value, positions) == np.concatenate([[0], np.cumsum(values == value)])).all()
