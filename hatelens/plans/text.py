"""Text jobs over the corpus: segmentation, slang expansion, stop words, cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.functions import text as X
from hatelens.labels import TARGETS
from hatelens.operators.cleaning import expanded, kept, load_dictionaries, segmented, with_words
from hatelens.operators.corpus import valid_corpus
from hatelens.operators.ranking import top_k_per_group
from hatelens.sources import tables
from hatelens.sources.sinks import output_path, write_parquet

# Sentence boundaries: runs of line breaks, or white space after ., ! , ? or an ellipsis.
SENTENCE_BREAK = r"(?U)(?<=[.!?…])\s+|[\r\n]+"


def _dicts(spark: SparkSession, data_dir: str, lexicon=True, slang=True, stop=True):
    return load_dictionaries(
        tables.word_lexicon(spark, data_dir) if lexicon else None,
        tables.slang_terms(spark, data_dir) if slang else None,
        tables.stop_words(spark, data_dir) if stop else None)


def segment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each comment with lexicon words of 2-3 syllables joined by '_'."""
    d = _dicts(spark, data_dir, slang=False, stop=False)
    return with_words(tables.corpus(spark, data_dir), "content", "words", d).select("id", segmented("words").alias("tokens"))


def segment_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment segmented sentence by sentence, sentences joined with spaces.

    Sentences end at line breaks or at white space after '.', '!', '?' or an
    ellipsis; within a sentence words are segmented as in ``segment_words``.
    Output: ``id, text``.
    """
    d = _dicts(spark, data_dir, slang=False, stop=False)

    def marked(text: F.Column) -> F.Column:
        # A line break never occurs inside a token and is not a word token, so as a
        # marker between sentences it stops segmentation from joining across them.
        sentences = F.split(F.coalesce(text, F.lit("")), SENTENCE_BREAK)
        return F.flatten(F.transform(sentences, lambda s: F.array_append(X.tokenize(s), F.lit("\n"))))

    words = with_words(tables.corpus(spark, data_dir), "content", "words", d, marked)
    return words.select("id", F.array_join(F.filter(segmented("words"), lambda t: t != "\n"), " ").alias("text"))


def expand_slang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with slang replaced once by the words of its expansion."""
    d = _dicts(spark, data_dir, lexicon=False, stop=False)
    return with_words(tables.corpus(spark, data_dir), "content", "words", d).select("id", expanded("words").alias("tokens"))


EXPAND_SLANG_SQL = r"""
WITH dict AS (SELECT slang, arg_min(expansion, line_no) AS expansion FROM slang_terms GROUP BY slang),
t AS (SELECT id, unnest(regexp_extract_all(coalesce(content, ''), '[\p{L}\p{M}\p{N}_]+|[^\s\p{Z}]')) AS tok,
             generate_subscripts(regexp_extract_all(coalesce(content, ''), '[\p{L}\p{M}\p{N}_]+|[^\s\p{Z}]'), 1) AS pos
      FROM annotated_comments),
e AS (SELECT t.id, t.pos, CASE WHEN d.slang IS NULL THEN [t.tok]
             ELSE list_filter(string_split(coalesce(d.expansion, ''), ' '), lambda w: w <> '') END AS words
      FROM t LEFT JOIN dict d ON d.slang = t.tok),
g AS (SELECT id, flatten(list(words ORDER BY pos)) AS tokens FROM e GROUP BY id)
SELECT a.id, coalesce(g.tokens, []::VARCHAR[]) AS tokens FROM annotated_comments a LEFT JOIN g USING (id)
"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content split on white space with exact stop-word matches dropped, joined by spaces."""
    d = _dicts(spark, data_dir, lexicon=False, slang=False)
    words = with_words(tables.corpus(spark, data_dir), "content", "words", d, X.whitespace_split)
    return words.select("id", F.array_join(kept("words"), " ").alias("text"))


REMOVE_STOP_WORDS_SQL = r"""
WITH sw AS (SELECT DISTINCT word FROM stop_words),
t AS (SELECT id, unnest(list_filter(regexp_split_to_array(coalesce(content, ''), '[\s\p{Z}]+'), lambda x: x <> '')) AS tok,
             generate_subscripts(list_filter(regexp_split_to_array(coalesce(content, ''), '[\s\p{Z}]+'), lambda x: x <> ''), 1) AS pos
      FROM annotated_comments),
k AS (SELECT t.id, string_agg(t.tok, ' ' ORDER BY t.pos) AS text FROM t WHERE t.tok NOT IN (SELECT word FROM sw) GROUP BY t.id)
SELECT a.id, coalesce(k.text, '') AS text FROM annotated_comments a LEFT JOIN k USING (id)
"""


def clean_corpus_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every comment (segmentation, slang, stop words) and write ``id, split, clean_text``."""
    d = _dicts(spark, data_dir)
    cleaned = with_words(tables.corpus(spark, data_dir), "content", "words", d).select(
        "id", "split", F.array_join(kept("words"), " ").alias("clean_text"))
    return write_parquet(cleaned, output_path(spark, "clean_corpus_text", "clean", out_dir))


def slang_hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: raw tokens and how many of them are slang keys."""
    d = _dicts(spark, data_dir, lexicon=False, stop=False)
    words = with_words(tables.corpus(spark, data_dir), "content", "words", d)
    return words.groupBy("split").agg(
        F.sum(F.size("words")).cast("long").alias("tokens"),
        F.sum(F.size(F.filter("words", lambda w: w["slang"]))).cast("long").alias("slang_hits"))


SLANG_HIT_COUNT_SQL = r"""
WITH keys AS (SELECT DISTINCT slang FROM slang_terms),
t AS (SELECT split, regexp_extract_all(coalesce(content, ''), '[\p{L}\p{M}\p{N}_]+|[^\s\p{Z}]') AS toks FROM annotated_comments),
x AS (SELECT split, len(toks) AS n,
             (SELECT count(*) FROM (SELECT unnest(toks) AS tok) u WHERE u.tok IN (SELECT slang FROM keys)) AS hits FROM t)
SELECT split, sum(n)::BIGINT AS tokens, sum(hits)::BIGINT AS slang_hits FROM x GROUP BY split
"""


def stop_word_hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: tokens after segmentation and slang expansion, and how many are stop words."""
    d = _dicts(spark, data_dir)
    words = with_words(tables.corpus(spark, data_dir), "content", "words", d)
    tokens = F.size(expanded("words"))
    return words.groupBy("split").agg(
        F.sum(tokens).cast("long").alias("tokens"), F.sum(tokens - F.size(kept("words"))).cast("long").alias("dropped"))


def top_tokens_by_level(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent cleaned tokens for each target and level 1-3.

    Counts are pre-aggregated per (target, level, token) before ranking, and the
    ranking trims per hash bucket first, so no group of tokens lands whole in one task.
    """
    d = _dicts(spark, data_dir)
    cleaned = with_words(valid_corpus(tables.corpus(spark, data_dir)), "content", "words", d)
    # Count each token once per level vector first; fanning out to the five
    # targets then works on aggregated rows, not on every token occurrence.
    per_levels = (cleaned.select("levels", F.explode_outer(kept("words")).alias("token"))
                  .filter(F.col("token").isNotNull())
                  .groupBy("levels", "token").agg(F.count(F.lit(1)).alias("n")))
    per_target = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(len(TARGETS) - 1)), lambda t: F.struct(
            F.element_at(F.array(*[F.lit(x) for x in TARGETS]), t + 1).alias("target"),
            F.get(F.col("levels"), t).alias("level"))),
        lambda s: s["level"] > 0)
    counts = (per_levels.select("token", "n", F.inline(per_target))
              .groupBy("target", "level", "token").agg(F.sum("n").alias("occurrences")))
    ranked = top_k_per_group(counts, ["target", "level"],
                             [F.col("occurrences").desc(), F.col("token").asc()], k)
    return ranked.select("target", F.col("level").cast("int"), F.col("rank").cast("int"), "token", "occurrences")
