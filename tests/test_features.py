"""Vocabulary features against a plain-Python computation."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pytest

from hatelens.operators import features as FT
from hatelens.plans import features as FP
from tests.conftest import data_root

FILTERS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'
TABLE = str.maketrans(FILTERS, " " * len(FILTERS))
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def words(t):
    return [w for w in (t or "").lower().translate(TABLE).split(" ") if w]


@pytest.fixture(scope="module")
def setup():
    path = os.path.join(data_root(), "odd")
    c = pd.read_parquet(f"{path}/annotated_comments.parquet")
    train = c[c.split == "train"].sort_values("id")
    freq, first = {}, {}
    for i, t in zip(train.id, train.content):
        for p, w in enumerate(words(t)):
            freq[w] = freq.get(w, 0) + 1
            first.setdefault(w, (i, p))
    vocab = {w: k + 1 for k, w in enumerate(sorted(freq, key=lambda w: (-freq[w], first[w])))}
    lines = pd.read_parquet(f"{path}/vector_lines.parquet").sort_values("line_no")
    dim = int(lines.line.iloc[0].split(" ")[1])
    vec = {}
    for n, line in zip(lines.line_no, lines.line):
        parts = line.split(" ")
        if n != 1 and len(parts) == dim + 1 and all(NUMBER.match(x) for x in parts[1:]):
            vec[parts[0]] = np.array(parts[1:], dtype=np.float32)
    return path, c, vocab, vec, dim


def test_embedding_matrix(spark, setup):
    path, _, vocab, vec, dim = setup
    got = {r.word_id: np.array(r.vector) for r in FP.build_embedding_matrix(spark, path).collect()}
    zeros = np.zeros(dim, dtype=np.float32)
    assert set(got) == set(range(len(vocab) + 1))
    assert np.allclose(got[0], zeros)
    assert all(np.allclose(got[vocab[w]], vec.get(w, zeros)) for w in vocab)


def test_pooled_vectors(spark, setup):
    path, c, vocab, vec, dim = setup
    zeros = np.zeros(dim, dtype=np.float32)
    exp = {}
    for i, t in zip(c.id, c.content):
        vs = [vec.get(w, zeros) for w in words(t) if w in vocab]
        if vs:
            m = np.stack(vs).astype(np.float64)
            exp[i] = np.concatenate([m.mean(0), m.max(0)])
    got = {r.id: np.array(r.features) for r in FP.pool_comment_vectors(spark, path).collect()}
    assert set(got) == set(exp)
    assert all(np.allclose(got[k], exp[k], atol=1e-5) for k in exp)


def test_blocks_get_each_vector_once(spark, monkeypatch):
    """Comments are pooled in blocks: the vectors that a block gets don't grow with the uses of their words."""
    monkeypatch.setattr(FT, "POOLED_TOGETHER", 250)
    ids = spark.createDataFrame([(i, [[1, 2, 1, 3], [3], [], [2]][i % 4]) for i in range(2000)], "id long, word_ids array<int>")
    vectors = spark.createDataFrame([(2, [4.0, -1.0]), (1, [1.0, -2.0])], "word_id int, vector array<float>")
    given, pool = spark.sparkContext.accumulator(0), FT._pooled(2)

    def counted(comments, used):
        given.add(used.num_rows)
        return pool(comments, used)

    monkeypatch.setattr(FT, "_pooled", lambda dim: counted)
    found = {r.id: tuple(r.features) for r in FT.pooled_vectors(ids, vectors, 2).collect()}
    expected = [(1.5, -1.25, 4.0, 0.0), (0.0, 0.0, 0.0, 0.0), None, (4.0, -1.0, 4.0, -1.0)]
    assert found == {i: expected[i % 4] for i in range(2000) if i % 4 != 2}
    assert given.value == 2 * 6  # two vectors for each of six blocks


def test_token_vectors(spark, setup):
    path, c, vocab, vec, dim = setup
    zeros = np.zeros(dim, dtype=np.float32)
    exp = {}
    for i, t in zip(c.id, c.content):
        known = [w for w in words(t) if w in vocab]
        for p, w in enumerate(known):
            exp[(int(i), p)] = (vocab[w], vec.get(w, zeros))
    got = {(r.id, r.pos): (r.word_id, np.array(r.vector, dtype=np.float32))
           for r in FP.lookup_token_vectors(spark, path).collect()}
    assert set(got) == set(exp)
    for k, (wid, v) in exp.items():
        assert got[k][0] == wid and np.allclose(got[k][1], v), k

def test_coverage(spark, setup):
    path, c, vocab, vec, _ = setup
    r = FP.word_vector_coverage(spark, path).first()
    train = c[c.split == "train"]
    occ = [w for t in train.content for w in words(t)]
    assert (r.vocab_words, r.vocab_with_vector, r.tokens, r.tokens_with_vector) == (
        len(vocab), sum(w in vec for w in vocab), len(occ), sum(w in vec for w in occ))


def test_vocabulary_ids_stable_under_repartitioning(spark, setup):
    path = setup[0]
    a = {r.word: r.word_id for r in FP.fit_vocabulary(spark, path).collect()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.word: r.word_id for r in FP.fit_vocabulary(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))


def test_subword_encoding(spark, setup):
    path, c, _, _, _ = setup
    train = c[c.split == "train"].sort_values("id")
    freq, first, cf, cfirst = {}, {}, {}, {}
    for i, t in zip(train.id, train.content):
        for p, w in enumerate(words(t)):
            freq[w] = freq.get(w, 0) + 1
            first.setdefault(w, (i, p))
            for j, ch in enumerate(w):
                piece = ch if j == 0 else "##" + ch
                cf[piece] = cf.get(piece, 0) + 1
                cfirst.setdefault(piece, (i, p, j))
    kept = sorted((w for w in freq if freq[w] >= 2), key=lambda w: (-freq[w], first[w]))
    vocab = {w: 4 + k for k, w in enumerate(kept)}
    chars = {x: 4 + len(kept) + k for k, x in enumerate(sorted(cf, key=lambda x: (-cf[x], cfirst[x])))}

    def encode(t):
        ids = []
        for w in words(t):
            ids += [vocab[w]] if w in vocab else [chars.get(ch if j == 0 else "##" + ch, 1) for j, ch in enumerate(w)]
        seq = [2] + ids[:48] + [3]
        return seq + [0] * (50 - len(seq)), [1] * len(seq) + [0] * (50 - len(seq))

    got = {r.id: (list(r.input_ids), list(r.attention_mask)) for r in FP.subword_encode(spark, path).collect()}
    assert got == {i: encode(t) for i, t in zip(c.id, c.content)}
