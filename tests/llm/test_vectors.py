"""Vector deduplication and compression equal brute-force versions on small built tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from hatelens.llm import embedding_dedup, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, key string, id int"


def table(spark, rows):
    """Vectors with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "k", 1)
                                  for i, v, label in rows], SCHEMA)


def linked_by_brute_force(rows, cosine=0.93):
    """For each id the number of links and the smallest id of its component."""
    usable = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows
              if v is not None and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, _, _ in rows}
    for i, v, label in usable:
        for j, w, other in usable:
            if i != j and label == other and len(v) == len(w) and v @ w / np.sqrt(v @ v) / np.sqrt(w @ w) >= cosine:
                links[i].add(j)
    found = {}
    for i in sorted(links):
        waiting = [i]
        while waiting:
            j = waiting.pop()
            if j not in found:
                found[j] = i
                waiting += links[j]
    return {i: (len(links[i]), found[i]) for i in links}


def answer(result):
    return {row.vec_id: (row.n_links, row.component_id) for row in result.collect()}


def test_groups_of_any_spread_equal_brute_force(spark):
    random = np.random.default_rng(3)
    rows = []
    for spread in (0.0, 0.05, 0.15, 0.25, 0.3, 0.4):  # from equal vectors to groups that straddle the bound
        for label in (0, 1):
            centre = random.normal(size=24)
            rows += [(len(rows) + k, centre * (1 + k % 3) + spread * (1 + k % 3) * random.normal(size=24), label) for k in range(25)]
    expected, got = linked_by_brute_force(rows), answer(embedding_dedup.near_duplicate_vectors(table(spark, rows)))
    assert got.keys() == expected.keys()
    assert all(got[i][0] <= n for i, (n, _) in expected.items())
    assert sum(n for n, _ in got.values()) >= 0.995 * sum(n for n, _ in expected.values())
    assert np.mean([got[i][1] == expected[i][1] for i in got]) >= 0.98


def test_odd_vectors_link_with_nothing(spark):
    v = [1.0, 2.0, 3.0]
    rows = [(5, v, 1), (3, [2.0, 4.0, 6.0], 1), (4, v, 2), (6, v, None), (7, None, 1), (8, [0.0, 0.0, 0.0], 1), (9, [1.0, None, 3.0], 1),
            (10, [1.0, float("nan"), 3.0], 1), (11, [1.0, float("inf"), 3.0], 1), (12, [1.0, 2.0], 1), (13, [], 1), (14, [-1.0, -2.0, -3.0], 1)]
    result = embedding_dedup.near_duplicate_vectors(table(spark, rows))
    assert answer(result) == {i: (1, 3) if i in (3, 5) else (0, i) for i, _, _ in rows}
    assert {row.vec_id for row in result.where("NOT kept").collect()} == {5}
    assert embedding_dedup.near_duplicate_vectors(table(spark, [])).count() == 0


def test_repeated_rows_and_ids(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.0, 1.0], 1), (2, [1.0, 0.1], 1), (None, [1.0, 0.0], 1)]
    result = [tuple(row) for row in embedding_dedup.near_duplicate_vectors(table(spark, rows)).collect()]
    assert sorted(result, key=str) == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True), (2, 0, 2, True), (None, 0, None, True)]


def compressed_by_brute_force(rows):
    """Codes, errors and codebooks by the textbook loop over whole vectors."""
    kept = sorted((i, v, label) for i, v, label in rows if v is not None and None not in v and np.isfinite(v).all())
    numbers = np.floor(4096 * np.array([v for _, v, _ in kept], np.float32).astype(float)).astype(int)
    parts = np.split(numbers, 8, axis=1)
    books = [part[:16].copy() for part in parts]

    def assigned(part, book):
        distances = ((part[:, None] - book[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(6):
        for part, book in zip(parts, books):
            nearest, _ = assigned(part, book)
            for entry in set(nearest):
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
    results = [assigned(part, book) for part, book in zip(parts, books)]
    codes = {i: "".join(f"{nearest[k]:02x}" for nearest, _ in results) for k, (i, _, _) in enumerate(kept)}
    errors = {i: int(sum(error[k] for _, error in results)) for k, (i, _, _) in enumerate(kept)}
    return codes, errors, ",".join(str(x) for book in books for entry in book for x in entry)


@pytest.mark.parametrize("n", [9, 300])
def test_codes_equal_brute_force(spark, n):
    random = np.random.default_rng(n)
    rows = [(int(i), [float(x) for x in np.float32(random.normal(size=16) / 4)], int(i) % 3 or None) for i in random.permutation(n)]
    rows[3] = (rows[3][0], [0.5] * 16, None)
    rows[4] = (rows[4][0], [0.5] * 16, 2)
    odd = [(1000, None, 1), (1001, [None] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [float("-inf")] * 16, 1)]
    coded, codebooks = vector_codes.compress_vectors(table(spark, rows + odd))
    codes, errors, written = compressed_by_brute_force(rows)
    assert {row.vec_id: (row.code, row.error) for row in coded.collect()} == {i: (codes[i], errors[i]) for i in codes}
    assert vector_codes.codebook_digest(codebooks) == hashlib.sha256(written.encode()).hexdigest()


def test_huge_components_and_empty_tables(spark):
    coded, _ = vector_codes.compress_vectors(table(spark, [(i, [1e9 * i] * 8, 1) for i in range(20)]))
    assert coded.count() == 20 and coded.where("error < 0").count() == 0
    coded, codebooks = vector_codes.compress_vectors(table(spark, [(1, None, 1)]))
    assert coded.count() == 0 and codebooks == []
