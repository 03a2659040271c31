"""Feature jobs: vocabulary, id sequences, embedding table and pooled vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.functions.words import pad_right
from hatelens.operators import dictionaries as D
from hatelens.operators import features as FT
from hatelens.operators import merges as M
from hatelens.operators import subwords as SW
from hatelens.session import work_dir
from hatelens.sources import tables
from hatelens.sources.sinks import output_path, write_parquet

TRAIN_SPLIT = "train"


def _vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = tables.corpus(spark, data_dir)
    return FT.fit_vocabulary(corpus.filter(F.col("split") == TRAIN_SPLIT))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vocabulary of the train split, numbered by frequency then first appearance."""
    return _vocabulary(spark, data_dir)


_WORDS_SQL = r"""list_filter(string_split(translate(lower(coalesce(content, '')),
  '!"#$%&()*+,-./:;<=>?@[\]^_`{|}~' || chr(9) || chr(10), repeat(' ', 33)), ' '), lambda w: w <> '')"""

VOCAB_CTE = f"""WITH occ AS (
  SELECT id, unnest({_WORDS_SQL}) AS word, generate_subscripts({_WORDS_SQL}, 1) AS pos
  FROM annotated_comments WHERE split = 'train'),
st AS (SELECT word, count(*) AS freq, min(id * 1000000000 + pos) AS first FROM occ GROUP BY word),
vocab AS (SELECT word, (row_number() OVER (ORDER BY freq DESC, first))::INT AS word_id, freq FROM st)
"""

FIT_VOCABULARY_SQL = VOCAB_CTE + "SELECT word, word_id, freq FROM vocab"


def texts_to_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment's known words as vocabulary ids, in text order."""
    return FT.texts_to_ids(tables.corpus(spark, data_dir), _vocabulary(spark, data_dir))


TEXTS_TO_IDS_SQL = VOCAB_CTE + f""",
allocc AS (SELECT id, unnest({_WORDS_SQL}) AS word, generate_subscripts({_WORDS_SQL}, 1) AS pos FROM annotated_comments),
ids AS (SELECT o.id, list(v.word_id ORDER BY o.pos) AS word_ids FROM allocc o JOIN vocab v USING (word) GROUP BY o.id)
SELECT a.id, coalesce(ids.word_ids, []::INT[]) AS word_ids FROM annotated_comments a LEFT JOIN ids USING (id)
"""


def pad_id_sequences(spark: SparkSession, data_dir: str, length: int = 50) -> DataFrame:
    """Id sequences brought to ``length``: zeros on the right, or the last ``length`` ids."""
    ids = texts_to_ids(spark, data_dir)
    return ids.select("id", pad_right(F.col("word_ids"), length).alias("padded"))


PAD_ID_SEQUENCES_SQL = TEXTS_TO_IDS_SQL.replace(
    "SELECT a.id, coalesce(ids.word_ids, []::INT[]) AS word_ids FROM annotated_comments a LEFT JOIN ids USING (id)",
    """, w AS (SELECT a.id, coalesce(ids.word_ids, []::INT[]) AS x FROM annotated_comments a LEFT JOIN ids USING (id))
SELECT id, CASE WHEN len(x) >= 50 THEN x[len(x) - 49:] ELSE list_concat(x, list_transform(range(50 - len(x)), lambda i: 0)) END AS padded
FROM w""")


def _vectors(spark: SparkSession, data_dir: str):
    lines = tables.vector_lines(spark, data_dir)
    dim = D.vector_dimension(lines)
    return D.word_vectors(lines, dim), dim


def build_embedding_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per word id 0..n: the pretrained vector or zeros."""
    vectors, dim = _vectors(spark, data_dir)
    return FT.embedding_matrix(_vocabulary(spark, data_dir), vectors, dim)


def lookup_token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedding vector of every known word position of every comment."""
    vectors, dim = _vectors(spark, data_dir)
    vocab = _vocabulary(spark, data_dir)
    ids = FT.texts_to_ids(tables.corpus(spark, data_dir), vocab)
    return FT.token_vectors(ids, FT.embedding_matrix(vocab, vectors, dim))


def pool_comment_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-then-max pooled word vectors of each comment with at least one known word."""
    vectors, dim = _vectors(spark, data_dir)
    vocab = _vocabulary(spark, data_dir)
    ids = write_parquet(FT.texts_to_ids(tables.corpus(spark, data_dir), vocab), work_dir(spark, "comment_word_ids"))
    return FT.pooled_vectors(ids, vocab.join(vectors, "word").select("word_id", "vector"), dim)


def word_vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the train vocabulary and of train word occurrences that have a vector."""
    vectors, _ = _vectors(spark, data_dir)
    vocab = _vocabulary(spark, data_dir)
    has = vocab.join(vectors.select("word", F.lit(1).alias("has")), "word", "left")
    agg = has.agg(F.count(F.lit(1)).alias("vocab_words"),
                  F.count("has").alias("vocab_with_vector"),
                  F.coalesce(F.sum("freq"), F.lit(0)).alias("tokens"),
                  F.coalesce(F.sum(F.when(F.col("has") == 1, F.col("freq"))), F.lit(0)).alias("tokens_with_vector"))
    return agg.select(
        F.col("vocab_words").cast("long"), F.col("vocab_with_vector").cast("long"),
        F.col("tokens").cast("long"), F.col("tokens_with_vector").cast("long"),
        F.coalesce(F.try_divide(F.col("tokens_with_vector").cast("double"), F.col("tokens")), F.lit(0.0))
        .alias("token_share"))


def subword_encode(spark: SparkSession, data_dir: str, length: int = 50, min_word_freq: int = 2) -> DataFrame:
    """Subword ids and attention mask of every comment at ``length``, first pieces kept.

    The vocabulary (frequent train words plus character pieces) is built from
    the train split; see ``operators.subwords``.
    """
    corpus = tables.corpus(spark, data_dir)
    vocab = SW.subword_vocabulary(corpus.filter(F.col("split") == TRAIN_SPLIT), min_word_freq)
    return SW.encode(corpus, vocab, length)


def learn_subword_merges(spark: SparkSession, data_dir: str, merges: int = 500, out_dir: str | None = None) -> DataFrame:
    """Byte-pair merges learned from the train words, so that unknown words can be encoded too.

    Writes the merges, which are the tokenizer, and the pieces of every comment as tables under ``out_dir``.
    """
    base = (out_dir or work_dir(spark, "subword_merges")).rstrip("/")
    learned = M.learn_merges(_vocabulary(spark, data_dir), lambda part: write_parquet(part, work_dir(spark, "merged_words")), merges)
    tokenizer = write_parquet(learned.coalesce(1), output_path(spark, "subword_merges", "merges", base))
    write_parquet(M.merged_pieces(tables.corpus(spark, data_dir), tokenizer), output_path(spark, "subword_merges", "pieces", base))
    return tokenizer
