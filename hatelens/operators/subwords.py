"""Subword encoding with a vocabulary built by Spark from the train split.

Pieces are whole words seen at least ``min_word_freq`` times in train, and
single characters: ``c`` for a word's first character and ``##c`` for the
following ones. A word in the vocabulary is one piece; any other word is
spelled out in character pieces, and a character never seen in train is
``[UNK]``. Ids: 0 ``[PAD]``, 1 ``[UNK]``, 2 ``[CLS]``, 3 ``[SEP]``, then words
by frequency (ties by first appearance), then characters the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatelens.functions.words import words
from hatelens.operators.ranking import global_rank

SPECIAL = ["[PAD]", "[UNK]", "[CLS]", "[SEP]"]
PAD_ID, UNK_ID, CLS_ID, SEP_ID = 0, 1, 2, 3
CONTINUATION = "##"
_POS_SCALE = 10 ** 9


def _occurrences(corpus: DataFrame) -> DataFrame:
    return (corpus.select("id", F.posexplode_outer(words(F.col("content"))).alias("pos", "word")))


def _char_pieces(word: F.Column) -> F.Column:
    chars = F.regexp_extract_all(word, F.lit("(?s)."), 0)
    return F.transform(chars, lambda c, j: F.when(j == 0, c).otherwise(F.concat(F.lit(CONTINUATION), c)))


def _first_key() -> F.Column:
    return (F.col("id").cast("decimal(38,0)") * F.lit(_POS_SCALE).cast("decimal(38,0)")
            + F.col("pos").cast("decimal(38,0)")).cast("decimal(38,0)")


def subword_vocabulary(train: DataFrame, min_word_freq: int = 2) -> DataFrame:
    """``piece, piece_id, kind`` (kind ``word`` or ``char``) from the train rows."""
    occ = _occurrences(train).filter(F.col("word").isNotNull())
    stats = occ.groupBy("word").agg(F.count(F.lit(1)).alias("freq"), F.min(_first_key()).alias("first"))
    kept = stats.filter(F.col("freq") >= min_word_freq)
    ranked_words = global_rank(kept, [F.col("freq").desc(), F.col("first").asc()], rank_col="r")
    n_words = ranked_words.count()
    chars = (occ.select("id", "pos", F.posexplode(_char_pieces(F.col("word"))).alias("j", "piece"))
             .groupBy("piece").agg(F.count(F.lit(1)).alias("freq"),
                                    F.min(_first_key() * F.lit(1000) + F.col("j")).alias("first")))
    ranked_chars = global_rank(chars, [F.col("freq").desc(), F.col("first").asc()], rank_col="r")
    first_word = len(SPECIAL)
    return (ranked_words.select(F.col("word").alias("piece"), (F.col("r") + first_word - 1).cast("int").alias("piece_id"),
                                F.lit("word").alias("kind"))
            .unionByName(ranked_chars.select("piece", (F.col("r") + first_word + n_words - 1).cast("int").alias("piece_id"),
                                             F.lit("char").alias("kind"))))


def encode(corpus: DataFrame, vocabulary: DataFrame, length: int = 50) -> DataFrame:
    """``id, input_ids, attention_mask``: ``[CLS]`` + first pieces + ``[SEP]``, padded to ``length``."""
    word_vocab = vocabulary.filter(F.col("kind") == "word").select(
        F.col("piece").alias("word"), F.col("piece_id").alias("word_piece"))
    char_vocab = vocabulary.filter(F.col("kind") == "char").select("piece", F.col("piece_id").alias("char_piece"))
    occ = _occurrences(corpus).join(word_vocab, "word", "left")
    whole = (occ.filter(F.col("word_piece").isNotNull())
             .select("id", "pos", F.lit(0).alias("j"), F.col("word_piece").alias("piece_id")))
    spelled = (occ.filter(F.col("word").isNotNull() & F.col("word_piece").isNull())
               .select("id", "pos", F.posexplode(_char_pieces(F.col("word"))).alias("j", "piece"))
               .join(char_vocab, "piece", "left")
               .select("id", "pos", "j", F.coalesce("char_piece", F.lit(UNK_ID)).alias("piece_id")))
    pieces = whole.unionByName(spelled)
    grouped = pieces.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pos", "j", "piece_id"))).alias("p"))
    ids = corpus.select("id").join(grouped, "id", "left").select(
        "id", F.coalesce(F.transform("p", lambda x: x["piece_id"]), F.array().cast("array<int>")).alias("ids"))
    body = F.slice("ids", 1, length - 2)
    seq = F.concat(F.array(F.lit(CLS_ID)), body, F.array(F.lit(SEP_ID)))
    pad = F.array_repeat(F.lit(PAD_ID), F.lit(length) - F.size(seq))
    return ids.select("id", F.concat(seq, pad).alias("input_ids"),
                      F.concat(F.array_repeat(F.lit(1), F.size(seq)), F.array_repeat(F.lit(0), F.size(pad)))
                      .alias("attention_mask"))
