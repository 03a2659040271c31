"""Where models are saved and found again.

Each training run saves to a fresh folder ``<root>/hatelens/models/<name>/<key>/<time>-<id>``
under the checkpoint root (``key`` identifies the training data), so nothing
is ever overwritten; scoring jobs load the newest folder that holds a complete
saved model.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from hatelens.session import checkpoint_root


def model_family_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/hatelens/models/{name}/{key}"


def new_model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{model_family_dir(spark, data_dir, name)}/{stamp}-{uuid.uuid4().hex[:8]}"


def latest_model_dir(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """The newest saved model of ``name`` trained on ``data_dir``, or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    family = jvm.org.apache.hadoop.fs.Path(model_family_dir(spark, data_dir, name))
    fs = family.getFileSystem(conf)
    if not fs.exists(family):
        return None
    runs = sorted((s.getPath().toString() for s in fs.listStatus(family) if s.isDirectory()), reverse=True)
    for run in runs:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(run + "/metadata/_SUCCESS")):
            return run
    return None


def save(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path
