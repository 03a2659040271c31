"""The label space shared by every job.

A comment gets one level per target. Level 0 means the target is absent and
never yields a label; levels 1-3 render as clean, offensive and hate.
"""

# Target names, in the fixed order used by level vectors and score layouts.
TARGETS = ["individual", "groups", "religion", "race", "politics"]

# Rendered names of levels 1, 2 and 3 (level 0, "absent", has no name).
LEVEL_NAMES = ["clean", "offensive", "hate"]

# Number of levels per target, 0 included.
N_LEVELS = 4

# Separators used by the two producer styles of rendered labels
# ("individual#hate" and "race: clean"); "#" is what this package writes.
LABEL_SEPARATORS = ["#", ": "]
DEFAULT_SEPARATOR = "#"

# Level columns of the labelled corpus, in target order.
LEVEL_COLUMNS = list(TARGETS)
