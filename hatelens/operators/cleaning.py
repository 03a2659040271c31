"""Corpus text cleaning with dictionaries that are tables.

Cleaning is: tokenize, join multi-syllable words found in a lexicon, expand slang tokens, drop stop
words. Nothing is lower-cased, stripped of accents or Unicode-normalised: case and composed versus
decomposed forms matter.

The tokens of each distinct text, and their runs of two and three, are joined to one table of
dictionary entries, which the planner broadcasts or shuffles by its size. What was found is gathered
per text and scanned from left to right.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatelens.functions.text import WORD_TOKEN_PATTERN, tokenize
from hatelens.operators.dictionaries import slang_dictionary

#: A dictionary entry: whether a run of tokens that equals it becomes one token, whether it is slang, the
#: words that it stands for, and those of them that aren't stop words.
ENTRIES = "word string, joins boolean, slang boolean, expanded array<string>, kept array<string>"


def dictionary_entries(lexicon: DataFrame | None = None, slang: DataFrame | None = None,
                       stop_words: DataFrame | None = None) -> DataFrame:
    """One table of all entries, for the dictionaries that are given.

    ``slang`` has one row per key. Its expansions are the non-empty pieces split on spaces, so a null
    or blank one removes the token. Expansions are not expanded again.
    """
    spark = next(table for table in (lexicon, slang, stop_words) if table is not None).sparkSession
    rows = spark.createDataFrame([], "word string, joins boolean, expanded array<string>, stop boolean")
    stops = spark.createDataFrame([], "word string") if stop_words is None else stop_words.select("word").distinct()
    nothing = F.lit(None).cast("array<string>")
    if lexicon is not None:
        rows = rows.union(lexicon.select("word", F.col("word").rlike(WORD_TOKEN_PATTERN), nothing, F.lit(False)))
    if slang is not None:
        words = F.filter(F.split(F.coalesce("expansion", F.lit("")), " "), lambda w: w != "")
        rows = rows.union(slang.select("slang", F.lit(False), words, F.lit(False)))
    rows = rows.union(stops.select("word", F.lit(False), nothing, F.lit(True)))
    entries = rows.where("word IS NOT NULL").groupBy("word").agg(
        F.bool_or("joins").alias("joins"), F.first("expanded", ignorenulls=True).alias("expanded"), F.bool_or("stop").alias("stop"))

    parts = entries.select(F.col("word").alias("slang_word"), F.posexplode("expanded").alias("pos", "word"))
    kept = parts.join(stops, "word", "left_anti").groupBy("slang_word").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))), lambda x: x["word"]).alias("left"))
    own = F.when(F.col("stop"), F.array().cast("array<string>")).otherwise(F.array("word"))
    is_slang = F.col("expanded").isNotNull()
    return entries.join(kept, F.col("word") == F.col("slang_word"), "left").select(
        "word", "joins", is_slang.alias("slang"), F.coalesce("expanded", F.array("word")).alias("expanded"),
        F.when(is_slang, F.coalesce("left", F.array().cast("array<string>"))).otherwise(own).alias("kept"))


def load_dictionaries(lexicon: DataFrame | None, slang_terms: DataFrame | None, stop_words: DataFrame | None) -> DataFrame:
    """Entries of the dictionary tables; the first line of a repeated slang key wins."""
    return dictionary_entries(lexicon, slang_dictionary(slang_terms) if slang_terms is not None else None, stop_words)


def with_words(df: DataFrame, text: str, out: str, entries: DataFrame, split: Callable[[Column], Column] = tokenize) -> DataFrame:
    """Add ``out``: the words of ``text`` as structs with text, slang, expanded and kept.

    From left to right, the longest run of three or two tokens whose '_'-joined text is a joining
    entry becomes one word; other tokens are words by themselves. Null text has none.
    """
    keyed = df.withColumn("_key", F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)))
    texts = keyed.select("_key", F.col(text).alias("_text")).dropDuplicates(["_key"]).select("_key", split(F.col("_text")).alias("_tokens"))

    def runs(token: Column, i: Column) -> Column:
        two = F.concat(token, F.lit("_"), F.get("_tokens", i + 1))
        three = F.concat(two, F.lit("_"), F.get("_tokens", i + 2))
        return F.array(*[F.struct(i.alias("at"), F.lit(-n).alias("less"), run.alias("run")) for n, run in ((1, token), (2, two), (3, three))])

    def word(text: Column, slang: Column, expanded: Column, kept: Column) -> Column:
        return F.struct(text.alias("text"), slang.alias("slang"), expanded.alias("expanded"), kept.alias("kept"))

    # Only runs that the dictionaries change are gathered; a token that they leave as it is follows from the text.
    # With a plain inline, the planner would compute the runs a second time to filter empty arrays.
    found = (texts.select("_key", F.inline_outer(F.flatten(F.transform("_tokens", runs))))
             .join(entries, F.col("run") == F.col("word")).where("IF(less = -1, slang OR size(kept) = 0, joins)")
             .groupBy("_key").agg(F.collect_list(F.struct("at", "less", word(*map(F.col, ("run", "slang", "expanded", "kept"))).alias("word"))).alias("_found")))

    def unchanged(token: Column, i: Column) -> Column:
        return F.struct(i.alias("at"), F.lit(0).alias("less"), word(token, F.lit(False), F.array(token), F.array(token)).alias("word"))

    tokens = F.transform("_tokens", unchanged)
    texts = texts.join(found, "_key", "left").select(
        "_key", F.sort_array(F.when(F.col("_found").isNull(), tokens).otherwise(F.concat(tokens, "_found"))).alias("_runs"))

    # Spark copies the state at every step, so it has the places of the words and not the words.
    def take(state: Column, x: Column) -> Column:
        taken = F.struct(F.array_append(state["taken"], x["i"]).alias("taken"), x["end"].alias("free"))
        return F.when(x["at"] < state["free"], state).otherwise(taken)

    steps = F.transform("_runs", lambda x, i: F.struct(i.alias("i"), x["at"].alias("at"), (x["at"] + F.greatest(-x["less"], F.lit(1))).alias("end")))
    start = F.struct(F.array().cast("array<int>").alias("taken"), F.lit(0).alias("free"))
    taken = F.aggregate(steps, start, take, lambda state: state["taken"])
    scanned = texts.select("_key", F.transform(taken, lambda i: F.get("_runs", i)["word"]).alias("_words"))
    nothing = F.array().cast("array<struct<text: string, slang: boolean, expanded: array<string>, kept: array<string>>>")
    return (keyed.join(scanned, "_key", "left").withColumn(out, F.coalesce("_words", nothing))
            .select(*[c for c in df.columns if c != out], out))


def segmented(words: str) -> Column:
    """The words themselves, with lexicon words joined."""
    return F.transform(words, lambda w: w["text"])


def expanded(words: str) -> Column:
    """The words with slang replaced, stop words included."""
    return F.flatten(F.transform(words, lambda w: w["expanded"]))


def kept(words: str) -> Column:
    """The words with slang replaced and stop words dropped, order and repeats kept."""
    return F.flatten(F.transform(words, lambda w: w["kept"]))
