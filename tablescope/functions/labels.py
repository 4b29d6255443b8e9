"""Readable names for predicted classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the danger classifier's classes, trailing space included as users know it.
DANGEROUS = "Dangerous"
NOT_DANGEROUS = "Don't Worry it's not Dangerous "
NEUTRAL = "Neutral"


def label_name(c: Column, names: dict[int, str] | None = None, default: str = NEUTRAL) -> Column:
    """Map class values to names; any other value, null included, gives ``default``."""
    names = {1: DANGEROUS, 0: NOT_DANGEROUS} if names is None else names
    out = None
    for value, name in names.items():
        out = (F.when(c == value, name) if out is None else out.when(c == value, name))
    return F.lit(default) if out is None else out.otherwise(default)
