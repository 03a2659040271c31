"""Exact and near-duplicate operators on small built rows."""

from __future__ import annotations

import random
import uuid

import pytest

from hatelens.llm.components import linked_components
from hatelens.llm.exact_dedup import DigestIndex, deduplicate, drop_exact_duplicates, new_index
from hatelens.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from hatelens.session import work_dir

SCHEMA = "doc_id long, text string, keep_id long, key string"


def documents(spark, rows):
    """Documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, text, 7, "x") for i, text in rows], SCHEMA).repartition(3)


def test_exact_duplicates(spark):
    rows = [(4, "a  b"), (2, "a\tb"), (3, "A b"), (9, None), (8, ""), (5, "a b"), (5, "a b")]
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in deduplicate(documents(spark, rows), new_index(spark)).collect()}
    assert found == {(2, 2, 4, True), (4, 2, 4, False), (5, 2, 4, False), (3, 3, 1, True), (8, 8, 2, True), (9, 8, 2, False)}
    left = drop_exact_duplicates(documents(spark, rows + [(2, "a\tb")]), new_index(spark))
    assert left.columns == ["doc_id", "text", "keep_id", "key"]
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 8]


def test_index_persists_between_batches(spark):
    path = work_dir(spark, "test-index")
    deduplicate(documents(spark, [(5, "seen"), (6, "other")]), DigestIndex(spark, path, 4)).collect()
    again = DigestIndex(spark, path, 4)
    found = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(documents(spark, [(1, "seen"), (2, "new")]), again).collect()}
    assert found == {1: (5, False), 2: (2, True)}
    assert again.rows().count() == 3


@pytest.mark.parametrize("operator", [
    lambda docs: deduplicate(docs, new_index(docs.sparkSession)), near_duplicate_groups, drop_near_duplicates])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def brute_components(rows, size, percent):
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    sets = {i: shingles(text) for i, text in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] < root[b]:
                    root[b], changed = root[a], True
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    random.seed(3)
    words = [uuid.UUID(int=random.getrandbits(128)).hex[:6] for _ in range(400)]
    rows = [(1000, None), (1001, ""), (1002, "one two"), (1003, "ONE  two"), (1004, "two one")]
    for group in range(12):
        text = random.choices(words, k=random.choice([12, 60, 150]))
        for copy in range(8):  # chains: each copy changes the one before
            rows.append((group * 10 + copy, " ".join(text)))
            text = [random.choice(words) if random.random() < 0.025 else word for word in text]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(spark, rows), 4).collect()}
    assert found == brute_components(rows, 4, 80)
    left = drop_near_duplicates(documents(spark, rows), 4)
    assert {r.doc_id for r in left.collect()} == {i for i, (_, root) in found.items() if i == root}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80), (90, 80)], "a long, b long")
    assert {(r.child, r.parent) for r in linked_components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(90, 80)}


def test_texts_survive_where_ids_repeat_or_are_missing(spark):
    rows = [(3, "x"), (7, "x"), (7, "only copy of y"), (2, "a b"), (2, "a  b"), (None, "x"), (None, "only copy of z"), (5, "a b")]
    for operator in (lambda docs: drop_exact_duplicates(docs, new_index(spark)), drop_near_duplicates):
        left = operator(documents(spark, rows))
        assert left.columns == ["doc_id", "text", "keep_id", "key"]
        assert sorted(" ".join(r.text.split()) for r in left.collect()) == ["a b", "only copy of y", "only copy of z", "x"]


def test_template_families_match_brute_force(spark):
    random.seed(11)
    base = [f"w{i}" for i in range(40)]
    rows = []
    for i in range(80):  # texts of one template that overlap by 60 to 95 %, of different lengths
        text = base[:random.choice([36, 40])]
        start = random.randrange(30)
        text[start:start + random.randint(1, 5)] = [f"x{random.randrange(12)}" for _ in range(random.randint(1, 5))]
        rows.append((i, " ".join(text)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(spark, rows), 4).collect()}
    assert found == brute_components(rows, 4, 80)
