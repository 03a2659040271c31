"""Session and work-folder helpers.

Jobs write their tables, checkpoints and models under a work root. On a cluster
this is the shared folder named by ``spark.checkpoint.dir``; the helpers read it
from the session and only fall back to a fresh local folder in local mode.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "hatelens",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Sessions with the same ``checkpoint_dir`` find each other's saved models.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``, so that later sessions find what earlier ones saved there, else
    the directory already set on the context (a new one for each session).
    When neither is set and the session runs in local mode, a fresh local
    folder is created and registered; on a cluster an unset value is an error,
    because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    if not sc.getCheckpointDir():
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hatelens-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder under the checkpoint root for one job's outputs.

    With ``unique`` a fresh run id is appended, so repeated runs never clash
    and nothing has to be deleted.
    """
    root = checkpoint_root(spark)
    pieces = ["hatelens", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex[:12])
    return _join(root, *pieces)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
