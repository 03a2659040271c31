"""Per-row evaluation terms; jobs average them with one aggregation.

Level metrics (five targets): h counts targets whose predicted level is
non-zero and equals the gold level; np and ng count non-zero predicted and gold
levels. Bit metrics (fifteen or twenty bits): h counts positions that are 1 on
both sides. Every ratio is 0 on a zero denominator, so a correct all-zero row
scores 0 and still counts in the means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLIP = 1e-7


def _sum_ints(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0), lambda acc, x: acc + x)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when ``den`` is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def nonzero_count(levels: Column) -> Column:
    return F.size(F.filter(levels, lambda x: x != 0))


def level_hits(pred: Column, gold: Column) -> Column:
    """Targets predicted non-zero and equal to gold."""
    return _sum_ints(F.zip_with(pred, gold, lambda p, g: ((p != 0) & (p == g)).cast("int")))


def bit_hits(pred: Column, gold: Column) -> Column:
    """Positions that are 1 on both sides."""
    return _sum_ints(F.zip_with(pred, gold, lambda p, g: ((p == 1) & (g == 1)).cast("int")))


def ones(bits: Column) -> Column:
    return _sum_ints(bits)


def level_scores(pred: Column, gold: Column) -> Column:
    """``struct<precision, recall, f1>`` of one row of level vectors."""
    h = level_hits(pred, gold)
    n_p = nonzero_count(pred)
    n_g = nonzero_count(gold)
    return F.struct(safe_ratio(h, n_p).alias("precision"),
                    safe_ratio(h, n_g).alias("recall"),
                    safe_ratio(2 * h, n_p + n_g).alias("f1"))


def bit_scores(pred: Column, gold: Column) -> Column:
    """``struct<exact, jaccard, f1>`` of one row of bit vectors."""
    h = bit_hits(pred, gold)
    n_p = ones(pred)
    n_g = ones(gold)
    exact = F.forall(F.zip_with(pred, gold, lambda p, g: p == g), lambda x: x).cast("double")
    return F.struct(exact.alias("exact"),
                    safe_ratio(h, n_p + n_g - h).alias("jaccard"),
                    safe_ratio(2 * h, n_p + n_g).alias("f1"))


def harmonic_mean(p: Column, r: Column) -> Column:
    """2PR/(P+R), 0 when P+R is 0."""
    return safe_ratio(2 * p * r, p + r)


def bce_terms(probs: Column, bits: Column) -> Column:
    """``struct<loss_sum, hits, n>`` of binary cross-entropy and agreement.

    Probabilities are clipped to [1e-7, 1 - 1e-7]; agreement compares
    ``p > 0.5`` with the bit.
    """
    def term(p, y):
        pc = F.least(F.greatest(p, F.lit(CLIP)), F.lit(1.0 - CLIP))
        return -(y * F.log(pc) + (1 - y) * F.log(1 - pc))
    losses = F.zip_with(probs, bits, term)
    agree = F.zip_with(probs, bits, lambda p, y: ((p > 0.5).cast("int") == y).cast("int"))
    return F.struct(F.aggregate(losses, F.lit(0.0), lambda a, x: a + x).alias("loss_sum"),
                    _sum_ints(agree).alias("hits"),
                    F.size(bits).alias("n"))
