"""Credentials in texts, those that are spread over several parts included.

Three firm formats are always reported: values assigned to a secret's name, access key ids and long
hexadecimal strings. A random-looking word alone is a weak candidate. It is reported as
``linked`` only where an identifier and an endpoint stand close to it in the same document, found
by an interval join on stretches of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hatelens.llm.common import id_and_text, read_corpus_table, stored

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
FIRM = ("assign", "access", "hex")

IDENTIFIER = r"""(?i:client_?id|key_?id|account|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"https?://[A-Za-z0-9.-]+"
#: A whole word of at least 20 characters; it is a candidate if it has a small letter, a capital and a digit.
WEAK = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

#: Characters within which the parts of a credential belong together.
SCOPE = 500


def _lengths(pattern: str, text: str = "text") -> Column:
    """Lengths of the stretches before each match, of the matches, and of their values.

    The value is group 2 of an assignment, else the match; that of a long word without mixed characters is empty.
    """
    regex = F.lit(pattern)
    group = 2 if pattern == ASSIGN else 0

    def value_length(value: Column) -> Column:
        mixed = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
        return F.when(mixed, F.length(value)).otherwise(0) if pattern == WEAK else F.length(value)

    found = F.struct(
        F.transform(F.split(text, pattern, -1), F.length).alias("gaps"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("matches"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(group)), value_length).alias("values"))
    return F.when(F.col(text).rlike(pattern), found)


def _numbered(found: str, kind: str) -> Column:
    """The matches of a kind in order, each with the stretch before it."""
    arrays = F.arrays_zip(f"{found}.gaps", f"{found}.matches", f"{found}.values")
    return F.transform(F.coalesce(arrays, F.array()), lambda match, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), match["gaps"].alias("gap"), match["matches"].alias("length"), match["values"].alias("value")))


def match_positions(lengths: DataFrame, kinds: list[str]) -> DataFrame:
    """Every match in its text: row_key, kind, start, end and the length of its value.

    Starts are running sums over the matches of a text, so a text takes time in proportion to its matches.
    """
    # With a plain inline, the planner would compute the arrays a second time to filter empty ones.
    matches = lengths.select("row_key", F.inline_outer(F.concat(*[_numbered(kind, kind) for kind in kinds]))).where("length IS NOT NULL")
    so_far = Window.partitionBy("row_key", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return matches.withColumn("end", end).select("row_key", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "value")


def weak_candidates(spans: DataFrame) -> DataFrame:
    """Random-looking words that overlap no firm span: row_key, start and end."""
    firm = F.col("kind").isin(*FIRM)
    candidates = spans.where(firm | ((F.col("kind") == "weak") & (F.col("value") > 0)))
    # Of the firm spans that start before a word ends, the one that reaches furthest tells whether any overlaps it.
    earlier = Window.partitionBy("row_key").orderBy(F.when(firm, F.col("start")).otherwise(F.col("end")), firm).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reach = F.max(F.when(firm, F.col("end"))).over(earlier)
    return candidates.withColumn("reach", F.coalesce(reach, F.lit(0))).where(~firm & (F.col("reach") <= F.col("start"))).select(
        "row_key", "start", "end")


def linked_secrets(spans: DataFrame) -> DataFrame:
    """Weak candidates with an identifier and an endpoint within SCOPE characters: row_key, start and end.

    Parts are reduced to the first and last of each stretch of SCOPE characters, which is enough to
    tell whether one is near, so a text full of parts doesn't pair them all.
    """
    part = F.when(F.col("kind").isin("identifier", "access"), "identifier").when(F.col("kind") == "endpoint", "endpoint")
    stretches = spans.withColumn("part", part).where("part IS NOT NULL").groupBy(
        "row_key", "part", F.floor(F.col("start") / SCOPE).alias("stretch")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    place = F.floor(F.col("start") / SCOPE)
    near = (weak_candidates(spans).withColumn("stretch", F.explode(F.array(place - 1, place, place + 1)))
            .join(stretches, ["row_key", "stretch"])
            .where((F.col("first") <= F.col("start") + SCOPE) & (F.col("last") >= F.col("start") - SCOPE)))
    return near.groupBy("row_key", "start", "end").agg(F.count_distinct("part").alias("parts")).where("parts = 2").drop("parts")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_credentials(docs: DataFrame) -> DataFrame:
    """Credentials in each document (doc_id, text).

    Returns one row per input row: doc_id, the number of firm spans of each kind, base_sha256 (of
    the firm spans written as kind:start:end) and spans (all spans, written so), by start. Offsets
    are code points, the end exclusive. Null and empty texts have no spans; repeated rows and rows
    without an id are treated like any other.
    """
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "identifier": IDENTIFIER, "endpoint": ENDPOINT, "weak": WEAK}
    texts = id_and_text(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Lengths are stored first: later steps would otherwise match the text again, and number the rows anew.
    lengths = stored(texts.select("doc_id", F.monotonically_increasing_id().alias("row_key"),
                                  *[_lengths(pattern).alias(name) for name, pattern in patterns.items()]), "match-lengths")
    spans = stored(match_positions(lengths, list(patterns)), "spans")
    firm = spans.where(F.col("kind").isin(*FIRM) & ((F.col("kind") != "assign") | (F.col("value") >= 6)))
    reported = firm.select("row_key", "start", F.array_position(F.array(*map(F.lit, FIRM)), F.col("kind")).alias("rank"), "end", "kind").unionByName(
        linked_secrets(spans.where((F.col("kind") != "assign") | (F.col("value") >= 6))).select(
            "row_key", "start", F.lit(len(FIRM) + 1).cast("long").alias("rank"), "end", F.lit("linked").alias("kind")))
    found = reported.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("all"))
    in_order = F.coalesce("all", F.array().cast("array<struct<start: bigint, rank: bigint, end: bigint, kind: string>>"))
    rows = lengths.select("doc_id", "row_key").join(found, "row_key", "left").withColumn("all", in_order)
    counts = [F.size(F.filter("all", _is(kind))).cast("long").alias(f"n_{kind}") for kind in FIRM]
    base = F.filter("all", lambda s: s["kind"] != "linked")
    return rows.select("doc_id", *counts, F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"), _written(F.col("all")).alias("spans"))


def _is(kind: str):
    return lambda span: span["kind"] == kind


def find_corpus_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in the whole documents table."""
    return find_credentials(read_corpus_table(spark, data_dir, "documents"))
