"""Scoring with a model of the user's own in place of the trained one."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hatelens.functions import labels as L
from hatelens.operators.cleaning import kept, with_words

#: Texts that the model gets at once.
BATCH = 256


def own_scorer(load: Callable[[], Callable[[np.ndarray], np.ndarray]], entries: DataFrame,
               batch_size: int = BATCH) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``scores`` and ``levels`` to rows by their cleaned ``content``.

    ``load`` runs once in each Python worker and returns the model: a function from an array of n
    cleaned texts to n rows of twenty scores, the one of target t and level l at position 4t + l. Each
    target gets the level with its highest score, the lowest on ties. Equal texts are scored once.
    """
    predict = predict_batch_udf(load, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size)

    def score(rows: DataFrame) -> DataFrame:
        texts = with_words(rows.select("content").distinct(), "content", "words", entries)
        scored = texts.select(F.col("content").alias("scored_text"), predict(F.array_join(kept("words"), " ")).alias("scores"))
        return (rows.join(scored, F.col("content").eqNullSafe(F.col("scored_text")), "left").drop("scored_text")
                .withColumn("levels", L.argmax_levels(F.col("scores"))))

    return score
