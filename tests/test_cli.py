"""The command line finds jobs by name and writes results."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from hatelens.__main__ import find_job, main
from hatelens.sources.records import decode_records
from tests.conftest import data_root


def test_find_job():
    assert find_job("clean_corpus_text").__name__ == "clean_corpus_text"
    assert find_job("running_label_totals").__module__ == "hatelens.streaming.records"
    assert find_job("no_such_job") is None
    assert find_job("_dicts") is None


def test_main_writes_result(spark, tmp_path):
    out = str(tmp_path / "sizes")
    assert main(["split_sizes", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3


def test_stream_continues_in_its_job_folder(spark, tmp_path):
    records = spark.read.parquet(os.path.join(data_root(), "sf0.001", "topic_records.parquet")).dropDuplicates(
        ["topic", "partition", "offset"])
    landed, job_dir = str(tmp_path / "topic_records.parquet"), str(tmp_path / "archive")
    archived = []
    for half in (0, 1):
        records.filter(F.pmod("offset", F.lit(2)) == half).coalesce(1).write.mode("append").parquet(landed)
        out = str(tmp_path / f"result{half}")
        assert main(["archive_records_by_channel", str(tmp_path), "--job-dir", job_dir, "--out", out]) == 0
        archived.append(spark.read.parquet(out).count())
    assert 0 < archived[0] < archived[1] == decode_records(records).count()


def test_jobs_without_a_folder_refuse_one(tmp_path):
    with pytest.raises(SystemExit):
        main(["split_sizes", str(tmp_path), "--job-dir", str(tmp_path)])


def test_sessions_with_one_checkpoint_folder_share_models(tmp_path):
    code = ("import sys; from hatelens.session import build_session; from hatelens.models import registry; "
            "from pyspark.ml import PipelineModel; from hatelens.models.stages import TextCleaner; "
            "from hatelens.operators.cleaning import dictionary_entries; "
            "spark = build_session('local[1]', checkpoint_dir=sys.argv[1]); "
            "found = registry.latest_model_dir(spark, 'tables', 'cleaner'); "
            "print('found' if found and PipelineModel.load(found).stages else 'saved'); "
            "words = dictionary_entries(stop_words=spark.createDataFrame([('a',)], 'word string')); "
            "registry.save(PipelineModel(stages=[TextCleaner(words)]), registry.new_model_dir(spark, 'tables', 'cleaner'))")
    runs = [subprocess.run([sys.executable, "-c", code, str(tmp_path)], capture_output=True, text=True, check=True).stdout
            for _ in range(2)]
    assert [run.split()[-1] for run in runs] == ["saved", "found"]
