"""Corpus ingest: valid rows plus quarantined rows equal the input."""

from __future__ import annotations

import os

from hatelens.plans import corpus
from tests.conftest import data_root


def test_ingest_partitions_input(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    out = str(tmp_path / "ingest")
    good = corpus.ingest_labelled_corpus(spark, folder, out_dir=out)
    bad = spark.read.parquet(f"{out}/quarantine")
    source = spark.read.parquet(f"{folder}/annotated_comments.parquet")
    assert good.count() + bad.count() == source.count()
    assert good.join(bad, "id").count() == 0
    assert bad.filter("reason IS NULL").count() == 0
    assert good.filter("content IS NULL").count() == 0
    assert {r.split for r in good.select("split").distinct().collect()} <= {"train", "dev", "test"}
