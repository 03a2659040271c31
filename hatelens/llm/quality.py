"""Quality scores from document statistics by kernel ridge regression.

Random Fourier features approximate a Gaussian kernel over a dozen statistics of each text. Each
partition sums its part of the normal equations, so any number of labelled documents fits. The
ridge scores are made probabilities by isotonic regression on labelled documents that the fit
left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.llm.common import held_out, id_and_text, read_corpus_table, slices, stored

KERNEL_FEATURES = 160
RIDGE = 1.0

#: Ridge scores are counted in this many steps before the isotonic fit.
SCORE_STEPS = 400

PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[i for i in range(33, 127) if not chr(i).isalnum()]] = True


def document_statistics(text: str | None) -> list[float]:
    """Length, word, line and character statistics of a whole text; all zero for null and empty ones."""
    if not text:
        return [0.0] * 12
    codes = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    size, count = codes.sum(), max(1, len(words))
    common = Counter(words).most_common(1)[0][1] if words else 0
    pairs = Counter(zip(words, words[1:]))
    return [
        np.log1p(len(text)), np.log1p(len(words)), len(text) / count if count < len(text) else 20.0,
        np.log1p(len(set(words))) / np.log1p(count), common / count, len(pairs) / count,
        codes[PUNCTUATION].sum() / size, codes[48:58].sum() / size, codes[65:91].sum() / size,
        (codes[33:39].sum() + codes[42] + codes[124]) / size, len(set(lines)) / len(lines),
        np.log1p(len(text) / len(lines))]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([document_statistics(text.as_py()) for text in batch.column("text")], pa.list_(pa.float64())),
        ], ["doc_id", "statistics"])


@dataclass
class QualityModel:
    """Scaling of the statistics, the random features, their weights, and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.directions + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.hstack([waves, np.ones((len(statistics), 1))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(statistics), self.steps, self.chances)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, length = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += length
    return np.repeat([block[0] for block in blocks], [int(block[2]) for block in blocks])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch.column("statistics").to_pylist(), float).reshape(batch.num_rows, -1)


def train_quality_model(statistics: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on the documents of ``statistics`` that have a quality label and are not held out.

    Two thirds of them serve the ridge fit and the rest the calibration. Rows without a label are
    left out; a repeated row counts each time. Returns None if no document is labelled.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))
    rows = stored(statistics.join(labels.where("label IS NOT NULL"), "doc_id").where(~held_out(F.col("doc_id")))
                  .withColumn("calibrates", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 3),
                  "labelled-statistics")
    size = len(document_statistics(None))
    moments = rows.agg(F.count(F.lit(1)), F.avg("label"), *[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop)
                                                            for i in range(size)]).first()
    if not moments[0]:
        return None
    random = np.random.default_rng(7)
    model = QualityModel(
        np.array(moments[2:2 + size]), np.maximum(np.array(moments[2 + size:]), 1e-6),
        random.normal(0, 0.3, (size, KERNEL_FEATURES)), random.uniform(0, 2 * np.pi, KERNEL_FEATURES),
        np.zeros(KERNEL_FEATURES + 1), np.array([0.0]), np.array([moments[1]]))
    width = KERNEL_FEATURES + 2

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            joined = np.hstack([model.features(_matrix(batch)), np.array(batch.column("label"))[:, None]])
            total += joined.T @ joined
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    cells = (rows.where(~F.col("calibrates")).select("statistics", "label").mapInArrow(equations, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    total = np.zeros(width * width)
    for cell in cells:
        total[cell["cell"]] = cell["value"]
    total = total.reshape(width, width)
    model.weights = np.linalg.solve(total[:-1, :-1] + RIDGE * np.eye(width - 1), total[:-1, -1])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.clip(np.round(model.raw_scores(_matrix(batch)) * SCORE_STEPS), -SCORE_STEPS, 2 * SCORE_STEPS)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), batch.column("label")], ["step", "label"])

    counts = (rows.where("calibrates").select("statistics", "label").mapInArrow(steps, "step long, label double")
              .groupBy("step").agg(F.avg("label").alias("label"), F.count(F.lit(1)).alias("n")).orderBy("step").collect())
    if counts:
        model.steps = np.array([row["step"] / SCORE_STEPS for row in counts])
        model.chances = isotonic(np.array([row["label"] for row in counts]), np.array([row["n"] for row in counts]))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.7) -> DataFrame:
    """Score documents (doc_id, text) after learning from labels (doc_id, quality).

    Returns one row per input row: doc_id, held_out, score (the chance of label 1) and predicted
    (1 from ``least_score`` on). Null and empty texts are scored by their zero statistics. Without
    any label each score is 0.5.
    """
    statistics = stored(id_and_text(docs).mapInArrow(_statistics, "doc_id long, statistics array<double>"), "statistics")
    model = train_quality_model(statistics, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.clip(model.scores(_matrix(batch)), 0, 1) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= least_score).cast("int").alias("predicted"))


def score_corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole documents table."""
    return score_quality(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"))
