"""hatelens: targeted hate-speech analytics on Spark.

The package cleans Vietnamese social-media comments, builds features, trains and
applies classifiers that rate each comment per target (individual, groups,
religion, race, politics) as clean, offensive or hateful, evaluates saved model
outputs with multi-label metrics, and keeps running totals over live chat with
Structured Streaming.

Layout:
  sources/    readers for the corpus, dictionaries, word vectors, chat items and
              topic records (batch and streaming)
  functions/  Column -> Column building blocks (text, labels, metrics)
  operators/  DataFrame -> DataFrame transformations
  models/     MLlib pipelines for the five-head and fifteen-output models
  streaming/  Structured Streaming sources, sinks and jobs
  plans/      runnable jobs: each takes (spark, data_dir) and returns a DataFrame
"""

from hatelens.labels import LEVEL_NAMES, TARGETS

__all__ = ["TARGETS", "LEVEL_NAMES"]
