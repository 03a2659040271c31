"""Byte-pair merges against a plain learner."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hatelens.operators import merges as M
from hatelens.plans import features
from tests.test_features import words


def join(symbols, left, right):
    out, i = [], 0
    while i < len(symbols):
        both = symbols[i:i + 2] == [left, right]
        out.append(left + right if both else symbols[i])
        i += 1 + both
    return out


def learned_by_hand(freq, most):
    spelled, found = {word: list(word) for word in freq}, []
    while len(found) < most:
        counts = Counter()
        for word, symbols in spelled.items():
            for pair in zip(symbols, symbols[1:]):
                counts[pair] += freq[word]
        if not counts or max(counts.values()) < 2:
            break
        (left, right), n = min(counts.items(), key=lambda x: (-x[1], x[0]))
        found.append((len(found) + 1, left, right, n))
        spelled = {word: join(symbols, left, right) for word, symbols in spelled.items()}
    return found


@pytest.mark.parametrize("seed", range(3))
def test_merges_equal_a_plain_learner(spark, seed, monkeypatch):
    random.seed(seed)
    monkeypatch.setattr(M, "TOP_PAIRS", 8)
    monkeypatch.setattr(M, "MOST_PENDING", 5)
    freq = {"".join(random.choices("aab$é\U0001f600", k=random.randint(1, 7))): random.randint(1, 4) for _ in range(40)}
    vocabulary = spark.createDataFrame(list(freq.items()), "word string, freq long")
    assert [tuple(row) for row in M.learn_merges(vocabulary, lambda part: part, 60).collect()] == learned_by_hand(freq, 60)


def test_corpus_merges_and_pieces(spark, sf001, tmp_path):
    found = [tuple(row) for row in features.learn_subword_merges(spark, sf001, out_dir=str(tmp_path)).orderBy("rank").collect()]
    corpus = spark.read.parquet(f"{sf001}/annotated_comments.parquet").collect()
    assert found == learned_by_hand(Counter(w for row in corpus if row.split == "train" for w in words(row.content)), 500)
    pieces = {row.id: row.pieces for row in spark.read.parquet(str(tmp_path / "pieces")).collect()}
    for row in corpus[:30]:
        expected = []
        for word in words(row.content):
            symbols = list(word)
            for _, left, right, _ in found:
                symbols = join(symbols, left, right)
            expected += symbols
        assert pieces[row.id] == expected


def test_no_words(spark):
    none = M.learn_merges(spark.createDataFrame([], "word string, freq long"), lambda part: part)
    assert none.count() == 0
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "ab")], "id long, content string")
    assert {row.id: row.pieces for row in M.merged_pieces(texts, none).collect()} == {1: [], 2: [], 3: ["a", "b"]}
