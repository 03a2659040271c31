"""Subword pieces learned by byte-pair merges.

Words start as single characters. Again and again, the pair of neighbouring symbols that occurs most
often becomes one symbol. Spark counts the pairs over all distinct words. One count serves for several
merges, as long as none of them can change which pair comes next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatelens.functions.words import words

MERGES = "rank int, left string, right string, occurrences bigint"

#: Most frequent pairs that are looked at after each count.
TOP_PAIRS = 500

#: Merges that are applied anew at each count before the merged words are stored.
MOST_PENDING = 40

# Every symbol stands between these two, which no word contains.
_START, _END = "\t", "\n"


def _spelled(word: Column) -> Column:
    """A word as one string of its characters as symbols."""
    return F.regexp_replace(word, "(?s)(.)", f"{_START}$1{_END}")


def _symbols(spelled: Column) -> Column:
    return F.split(F.substring(spelled, F.lit(2), F.length(spelled) - 2), _END + _START)


def _joined(spelled: Column, left: Column, right: Column) -> Column:
    """Join a pair of symbols wherever it stands, from left to right."""
    return F.replace(spelled, F.concat(F.lit(_START), left, F.lit(_END + _START), right, F.lit(_END)),
                     F.concat(F.lit(_START), left, right, F.lit(_END)))


def _merged(spelled: Column, merges: list[tuple[int, str, str]]) -> Column:
    """Apply merges in order. They are one constant, so that Spark compiles the same code for any number of them."""
    rules = F.array(*[F.struct(F.lit(left).alias("left"), F.lit(right).alias("right")) for _, left, right in merges])
    return F.aggregate(rules, spelled, lambda s, rule: _joined(s, rule["left"], rule["right"]))


def _top_pairs(spelled: DataFrame) -> list[tuple[int, str, str]]:
    """The most frequent pairs as (occurrences, left, right), the most frequent first, then by code points."""
    symbols = spelled.select("freq", _symbols(F.col("spelled")).alias("s")).where(F.size("s") > 1)
    pairs = symbols.select("freq", F.explode(F.arrays_zip(
        F.slice("s", F.lit(1), F.size("s") - 1).alias("left"), F.slice("s", F.lit(2), F.size("s") - 1).alias("right"))).alias("pair"))
    counts = pairs.groupBy("pair.left", "pair.right").agg(F.sum("freq").alias("occurrences"))
    top = counts.orderBy(F.desc("occurrences"), "left", "right").limit(TOP_PAIRS).collect()
    return [(row.occurrences, row.left, row.right) for row in top]


def certain_merges(top: list[tuple[int, str, str]], made: set[str], complete: bool) -> list[tuple[int, str, str]]:
    """The first of the ``top`` pairs that are sure to be merged next, in this order.

    Merging (a, b) changes only pairs that end in a or start with b, and what it makes occurs no more
    often than those. So the next pair is certain while it is more frequent than all of them. A
    symbol that was already ``made`` in another way can become more frequent, so nothing after it is
    certain. Neither are pairs as rare as the last one, unless the list is ``complete``.
    """
    found: list[tuple[int, str, str]] = []
    lefts, rights = set(), set()
    for occurrences, left, right in top:
        if found:
            changed = max((n for n, a, b in top if b in lefts or a in rights), default=0)
            if changed >= occurrences or (not complete and occurrences == top[-1][0]):
                break
        found.append((occurrences, left, right))
        lefts.add(left)
        rights.add(right)
        if left + right in made:
            break
        made.add(left + right)
    return found


def learn_merges(vocabulary: DataFrame, store: Callable[[DataFrame], DataFrame], most: int = 500, least: int = 2) -> DataFrame:
    """``rank, left, right, occurrences`` of up to ``most`` merges, learned from words and their ``freq``.

    Ties go to the smallest left, then right symbol by code points. Learning ends early when no pair
    occurs ``least`` times. ``store`` writes a table and reads it back.
    """
    spelled = store(vocabulary.select("freq", _spelled(F.col("word")).alias("spelled")))
    merges: list[tuple[int, str, str]] = []
    pending: list[tuple[int, str, str]] = []
    made: set[str] = set()
    while len(merges) < most:
        current = spelled.select("freq", _merged(F.col("spelled"), pending).alias("spelled")) if pending else spelled
        if len(pending) > MOST_PENDING:
            spelled, pending = store(current), []
            current = spelled
        top = _top_pairs(current)
        new = [merge for merge in certain_merges(top, made, len(top) < TOP_PAIRS) if merge[0] >= least][:most - len(merges)]
        if not new:
            break
        merges += new
        pending += new
    rows = [(rank, left, right, occurrences) for rank, (occurrences, left, right) in enumerate(merges, 1)]
    return vocabulary.sparkSession.createDataFrame(rows, MERGES)


def merged_pieces(corpus: DataFrame, merges: DataFrame) -> DataFrame:
    """``id, pieces``: the subword pieces of every text in ``content``, each distinct word cut once.

    Texts without words have no pieces.
    """
    rules = merges.agg(F.array_sort(F.collect_list(F.struct("rank", "left", "right"))).alias("rules"))
    occurrences = corpus.select("id", F.posexplode_outer(words(F.col("content"))).alias("pos", "word"))
    cut = occurrences.select("word").where("word IS NOT NULL").distinct().join(F.broadcast(rules)).select("word", _symbols(F.aggregate(
        "rules", _spelled(F.col("word")), lambda spelled, rule: _joined(spelled, rule["left"], rule["right"]))).alias("cut"))
    found = occurrences.join(cut, "word", "left").groupBy("id").agg(
        F.array_sort(F.collect_list(F.when(F.col("cut").isNotNull(), F.struct("pos", "cut")))).alias("found"))
    return found.select("id", F.flatten(F.transform("found", lambda x: x["cut"])).alias("pieces"))
