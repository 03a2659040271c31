"""Language identification by sparse logistic regression on character n-grams.

Letters, two and three at a time, are hashed to 65,536 features and weighted by TF-IDF, with
document frequencies counted over all documents that may be learned from. A multinomial
logistic regression is trained on a bounded sample with the follow-the-regularised-leader rule
and elastic-net penalties, which leave most weights at zero, and its scores are calibrated with one
temperature on documents of the sample that the training left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.llm.common import held_out, read_corpus_table, slices, use_small_batches

FEATURES = 1 << 16

#: Training documents of each language: the bound of the sample that reaches the driver.
SAMPLE_PER_LANGUAGE = 600

#: Languages up to which a model's table is dense. The weights of more are mostly zero and stored without zeros.
MOST_DENSE = 100

#: Characters of a text that are hashed at once, a bound on memory.
CHUNK = 1_000_000

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")

#: For each character of the basic plane itself if it is a letter, else a space; others count as letters.
LETTERS = np.array([i if chr(i).isalpha() else 32 for i in range(1 << 16)], np.uint32)


def ngram_features(text: str) -> Iterator[np.ndarray]:
    """Hashed features of a text's two- and three-letter sequences, a chunk at a time, with repeats."""
    text = text.lower()
    for start in range(0, len(text), CHUNK):
        part = " " + text[max(0, start - 2):start + CHUNK] + " "
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(codes < 1 << 16, LETTERS[codes & 0xFFFF], codes)
        codes = codes[(codes != 32) | (np.roll(codes, 1) != 32)]
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
        triples = (pairs[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x165667B1)
        yield np.concatenate([pairs >> np.uint32(16), triples >> np.uint32(16)]).astype(np.uint16)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            seen = np.zeros(FEATURES, bool)
            for features in ngram_features(text.as_py() or ""):
                seen[features] = True
            total += seen
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["feature", "docs"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text in batch.column("text"):
            counts = np.zeros(FEATURES, np.int64)
            for features in ngram_features(text.as_py() or ""):
                counts += np.bincount(features, minlength=FEATURES)
            used = np.flatnonzero(counts)
            rows.append((used.astype(np.uint16).tobytes(), counts[used].astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("lang"), pa.array([row[0] for row in rows], pa.binary()),
            pa.array([row[1] for row in rows], pa.binary())], ["doc_id", "lang", "features", "counts"])


def probabilities(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 5, alpha: float = 0.1,
               beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights (FEATURES x classes) from rows of (features, values, class), one step per row and pass."""
    pull, squares = np.zeros((2, FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(rows)):
            features, values, label = rows[i]
            z, n = pull[features], squares[features]
            w = weights(z, n)
            error = probabilities(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n + gradient ** 2
            pull[features] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / alpha * w
            squares[features] = grown
    return np.concatenate([weights(pull[i:i + 4096], squares[i:i + 4096]) for i in range(0, FEATURES, 4096)])


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    def loss(temperature: float) -> float:
        chances = probabilities(scores / temperature)[np.arange(len(labels)), labels]
        return -np.log(np.maximum(chances, 1e-12)).mean()
    return min(np.geomspace(0.05, 20, 121), key=loss) if len(labels) else 1.0


class DenseTable:
    """A row of weights for each feature."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def total(self, features: np.ndarray) -> np.ndarray:
        """The sum of the rows of ``features``, which may repeat."""
        if len(features) > FEATURES:
            return np.bincount(features, minlength=FEATURES).astype(np.float32) @ self.weights
        return self.weights[features].sum(axis=0, dtype=np.float64)


class SparseTable:
    """The same without the zeros."""

    def __init__(self, weights: np.ndarray):
        rows, self.columns = np.nonzero(weights)
        self.values, self.width = weights[rows, self.columns], weights.shape[1]
        self.columns = self.columns.astype(np.int32)
        self.lengths = np.bincount(rows, minlength=FEATURES)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def total(self, features: np.ndarray) -> np.ndarray:
        used, counts = np.unique(features, return_counts=True)
        lengths = self.lengths[used]
        places = np.arange(lengths.sum()) + np.repeat(self.starts[used] - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(self.columns[places], self.values[places] * np.repeat(counts, lengths), self.width)


@dataclass
class LanguageModel:
    """Learned languages and, for each feature, its IDF times its weight in each language, by temperature."""

    languages: list[str]
    table: DenseTable | SparseTable

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for null and texts without a letter."""
        if not self.languages or text is None or not LETTER.search(text):
            return UNKNOWN, 0.0
        total, length = np.zeros(len(self.languages)), 0
        for features in ngram_features(text):
            total += self.table.total(features)
            length += len(features)
        chances = probabilities(total / length)
        return self.languages[chances.argmax()], float(chances.max())


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn every language of documents (doc_id, text, lang), without the held-out ones.

    The sample has up to about 600 documents of each language, chosen by a hash of their id; a
    repeated row counts each time. Without any labelled text the model answers ``und``.
    """
    use_small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.col("lang").cast("string").alias("lang"))
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    totals = docs.groupBy("lang").count().collect()
    if not totals:
        return LanguageModel([], DenseTable(np.zeros((FEATURES, 0), np.float32)))
    languages = sorted(row["lang"] for row in totals)

    documents = sum(row["count"] for row in totals)
    frequencies = np.zeros(FEATURES)
    counted = docs.select("text").mapInArrow(_document_frequencies, "feature int, docs long")
    for row in counted.groupBy("feature").agg(F.sum("docs").alias("docs")).collect():
        frequencies[row["feature"]] = row["docs"]
    idf = np.log((1 + documents) / (1 + frequencies)) + 1

    share = F.create_map(*[F.lit(x) for row in totals for x in (row["lang"], SAMPLE_PER_LANGUAGE / row["count"])])
    place = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_000)) / 1_000_000
    sample = docs.where(place < share[F.col("lang")]).mapInArrow(
        _term_counts, "doc_id long, lang string, features binary, counts binary").collect()
    rows = []
    for row in sorted(sample, key=lambda row: (row["doc_id"] is None, row["doc_id"], row["features"])):
        features, counts = np.frombuffer(row["features"], np.uint16), np.frombuffer(row["counts"], np.float32)
        if len(features):
            rows.append((features, counts / counts.sum() * idf[features] * 100, languages.index(row["lang"])))
    fitted = [row for i, row in enumerate(rows) if i % 5] or rows
    weights = train_ftrl(fitted, len(languages))
    scores = np.array([values @ weights[features] for features, values, _ in rows[::5]])
    temperature = fitted_temperature(scores, np.array([label for _, _, label in rows[::5]]))
    table = (weights * idf[:, None] * 100 / temperature).astype(np.float32)
    return LanguageModel(languages, DenseTable(table) if len(languages) <= MOST_DENSE else SparseTable(table))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score for a text column."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])
    return predict(text)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents table and predict the language of each of its documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predicted_language(F.col("text"), train_language_model(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without texts in no learned language, all columns kept.

    Those are null texts, texts without a letter, and texts whose best language is no likelier
    than a guess among the learned ones (by a tenth).
    """
    model = train_language_model(docs)
    found = predicted_language(docs["text"].cast("string"), model)
    return docs.where(found["score"] * len(model.languages) >= 1.1 if len(model.languages) > 1 else found["score"] > 0)
