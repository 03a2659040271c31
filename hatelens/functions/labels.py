"""Label layouts: level vectors, bit encodings, decoders and rendered strings.

A level vector holds one level (0-3) per target in target order. Bit layouts:
  * fifteen bits: position 3t + l - 1 is set when target t has level l in 1-3;
  * twenty bits: five one-hot groups of four, position 4t + l.
Score layouts follow the same positions (20 softmax scores or 15 sigmoids).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hatelens.labels import LABEL_SEPARATORS, LEVEL_COLUMNS, LEVEL_NAMES, N_LEVELS, TARGETS


def level_vector(*cols: str) -> Column:
    """Pack the five level columns into ``array<int>`` in target order."""
    names = cols or LEVEL_COLUMNS
    return F.array(*[F.col(c).cast("int") for c in names])


def valid_levels(*cols: str) -> Column:
    """True when every level column is non-null and in 0-3."""
    names = cols or LEVEL_COLUMNS
    cond = F.lit(True)
    for c in names:
        cond = cond & F.col(c).isNotNull() & F.col(c).between(0, N_LEVELS - 1)
    return cond


def multi_hot(levels: Column) -> Column:
    """Fifteen bits: bit 3t + l - 1 is 1 when target t has level l in 1-3."""
    return F.flatten(F.transform(
        levels,
        lambda x: F.transform(F.sequence(F.lit(1), F.lit(N_LEVELS - 1)),
                              lambda lv: (x == lv).cast("int"))))


def one_hot(levels: Column) -> Column:
    """Twenty bits: bit 4t + l is 1 exactly when target t has level l."""
    return F.flatten(F.transform(
        levels,
        lambda x: F.transform(F.sequence(F.lit(0), F.lit(N_LEVELS - 1)),
                              lambda lv: (x == lv).cast("int"))))


def presence(levels: Column) -> Column:
    """1 where a target has any level 1-3, else 0."""
    return F.transform(levels, lambda x: (x > 0).cast("int"))


def argmax_levels(scores: Column, n_targets: int = len(TARGETS), n_levels: int = N_LEVELS) -> Column:
    """Decode grouped softmax scores to one level per target.

    Each head's level is the position of its highest score; ``array_position``
    returns the first occurrence, so the lowest level wins a tie.
    """
    def head(t):
        group = F.slice(scores, t * n_levels + 1, n_levels)
        return (F.array_position(group, F.array_max(group)) - 1).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(n_targets - 1)), head)


def threshold_bits(scores: Column, threshold: float = 0.5) -> Column:
    """1 where a score is at least ``threshold``, else 0."""
    return F.transform(scores, lambda s: (s >= F.lit(threshold)).cast("int"))


def complete_scores(scores: Column, size: int) -> Column:
    """True when ``scores`` holds exactly ``size`` non-null values."""
    return (scores.isNotNull() & (F.size(scores) == size)
            & F.forall(scores, lambda s: s.isNotNull()))


def render_labels(levels: Column, separator: str = "#") -> Column:
    """Render levels as ``target<sep>level`` strings in target order.

    Level 0 (target absent) and anything outside 1-3 give no string.
    """
    targets = F.array(*[F.lit(t) for t in TARGETS])
    names = F.array(*[F.lit(n) for n in LEVEL_NAMES])
    return F.array_compact(F.transform(
        levels,
        lambda x, i: F.when(x.between(1, len(LEVEL_NAMES)),
                            F.concat(F.element_at(targets, i + 1), F.lit(separator),
                                     F.element_at(names, x)))))


def label_separator(label: Column) -> Column:
    """The first of '#' or ': ' to occur in ``label``, or null when neither does."""
    hash_pos = F.instr(label, LABEL_SEPARATORS[0])
    colon_pos = F.instr(label, LABEL_SEPARATORS[1])
    return (F.when((hash_pos > 0) & ((colon_pos == 0) | (hash_pos < colon_pos)), F.lit(LABEL_SEPARATORS[0]))
            .when(colon_pos > 0, F.lit(LABEL_SEPARATORS[1])))


def parse_label(label: Column) -> Column:
    """Split a rendered label at its first separator.

    Returns ``struct<separator, target, level, known>``; ``known`` is true when
    the target is one of the five and the level one of the three names, exactly.
    """
    sep = label_separator(label)
    pos = F.when(sep == LABEL_SEPARATORS[0], F.instr(label, LABEL_SEPARATORS[0])) \
           .when(sep == LABEL_SEPARATORS[1], F.instr(label, LABEL_SEPARATORS[1]))
    target = F.when(sep.isNotNull(), F.substring(label, F.lit(1), pos - 1))
    level = F.when(sep.isNotNull(), label.substr(pos + F.length(sep), F.lit(1 << 30)))
    known = (sep.isNotNull() & target.isin(*TARGETS) & level.isin(*LEVEL_NAMES))
    return F.struct(sep.alias("separator"), target.alias("target"), level.alias("level"),
                    F.coalesce(known, F.lit(False)).alias("known"))


def known_label(label: Column) -> Column:
    """``struct<target, level>`` of a known label, or null for anything else."""
    p = parse_label(label)
    return F.when(p["known"], F.struct(p["target"].alias("target"), p["level"].alias("level")))
