"""Conversations from messages that quote each other.

Quote marks give each line its level. The paragraphs of each level are normalised and hashed, and
the hashes of quoted paragraphs are matched to the latest earlier message that wrote them. A message
answers the latest message that it quotes directly. Following those links to their start sorts messages
into conversations, in which each answer comes after what it answers and nothing is said twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hatelens.llm.common import stored

MARKS = r"^\s*(?:>\s?)*"


def _paragraphs(level: Column) -> Column:
    """Paragraphs of the lines at one quote level; lines of other levels part them like empty ones."""
    lines = F.transform("lines", lambda line: F.when(line["level"] == level, line["text"]).otherwise(""))
    return F.filter(F.split(F.array_join(lines, "\n"), r"\n\s*\n"), lambda paragraph: F.trim(paragraph) != "")


def _normal(paragraph: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(paragraph), r"[\s\p{Z}]+", " "))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Order messages (thread_id, number, role, text) by reply and remove their quotes.

    Returns one row per message: thread_id, opening (number of the message that its conversation
    starts with), number, reply_to (null for an opening message), depth, role, text (without
    quoted lines) and quoted (paragraphs quoted, at any level). The rows are sorted by thread_id, opening and
    number. Quotes are only matched to earlier messages of the same thread; a message whose quotes
    match none opens a conversation. Null texts count as empty. Rows that repeat a thread_id and
    number share links and keep their texts; rows without either are conversations of their own.
    """
    messages = messages.select("thread_id", F.col("number").cast("long").alias("number"), F.col("role").cast("string").alias("role"),
                               F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lines = F.transform(F.split("text", r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, MARKS, "").alias("text")))
    parsed = stored(messages.select("thread_id", "number", "role", lines.alias("lines")), "message-lines")
    levels = parsed.select("thread_id", "number", "lines", F.explode(
        F.array_distinct(F.transform("lines", lambda line: line["level"]))).alias("level"))
    passages = stored(levels.select("thread_id", "number", "level", F.explode(_paragraphs(F.col("level"))).alias("passage"))
                      .select("thread_id", "number", "level", F.xxhash64(_normal(F.col("passage"))).alias("passage")), "passages")

    # One ordered pass over a passage's writers and quoters: pairs of them would grow with the square of a common phrase.
    earlier = Window.partitionBy("thread_id", "passage").orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    uses = passages.where("level < 2 AND thread_id IS NOT NULL AND number IS NOT NULL").withColumn(
        "source", F.max(F.when(F.col("level") == 0, F.col("number"))).over(earlier))
    links = stored(uses.where("level = 1 AND source IS NOT NULL")
                   .groupBy("thread_id", "number").agg(F.max("source").alias("reply_to")), "replies")

    # Each round doubles the distance that a message looks back; messages that reached an opening sit out.
    paths = reached = None
    moving = links.select("thread_id", "number", F.col("reply_to").alias("opening"), F.lit(1).alias("depth"))
    while paths is None or not moving.isEmpty():
        known = moving if reached is None else reached.unionByName(moving)
        further = known.select("thread_id", F.col("number").alias("opening"), F.col("opening").alias("before"),
                               F.col("depth").alias("more"))
        paths = stored(moving.join(further, ["thread_id", "opening"], "left").select(
            "thread_id", "number", F.coalesce("before", "opening").alias("opening"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("before").isNotNull().alias("moves")), "paths")
        moving = paths.where("moves").drop("moves")
        ended = paths.where("NOT moves").drop("moves")
        reached = ended if reached is None else reached.unionByName(ended)
    paths = reached

    quoted = passages.where("level > 0").groupBy("thread_id", "number").agg(F.count(F.lit(1)).alias("quoted"))
    own = F.array_join(F.transform(F.filter("lines", lambda line: line["level"] == 0), lambda line: line["text"]), "\n")
    key = ["thread_id", "number"]
    ordered = parsed.join(links, key, "left").join(paths, key, "left").join(quoted, key, "left").select(
        "thread_id", F.coalesce("opening", "number").alias("opening"), "number", "reply_to",
        F.coalesce("depth", F.lit(0)).alias("depth"), "role", F.btrim(own, F.lit(" \t\r\n")).alias("text"),
        F.coalesce("quoted", F.lit(0)).alias("quoted"))
    return stored(ordered, "conversations").orderBy("thread_id", "opening", "number")
