"""Text helpers: fixed warehouse widths and exact-text label checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verdict that marks an occurrence as a duplicate to drop. Exact text: case and
# surrounding spaces matter.
DROP_LABEL = "No"
KEEP_LABEL = "Yes"


def cut(c: Column | str, width: int) -> Column:
    """The first ``width`` characters (not bytes); shorter text and nulls pass unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, 1, width)
