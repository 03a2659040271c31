"""Word splitting for vocabulary features.

Words are lower-cased, ASCII punctuation (except the apostrophe), tab and
newline become spaces, and the text is split on single spaces with empty
pieces dropped. '_' counts as punctuation, so segmented compounds split again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters replaced by a space before splitting (tab and newline included).
WORD_FILTERS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'


def words(text: Column) -> Column:
    """Normalized words of ``text`` in order; null text has none."""
    spaced = F.translate(F.lower(F.coalesce(text, F.lit(""))), WORD_FILTERS, " " * len(WORD_FILTERS))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def pad_right(ids: Column, length: int) -> Column:
    """Exactly ``length`` ids: right-padded with zeros, or the last ``length`` ids when longer."""
    kept = F.slice(ids, F.greatest(F.size(ids) - length + 1, F.lit(1)), length)
    return F.concat(kept, F.array_repeat(F.lit(0), F.lit(length) - F.size(kept)))
