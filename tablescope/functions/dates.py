"""Parsing day.month.year date text without failing on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text must be day.month.year: one or two digits, one or two digits, four digits.
DAY_MONTH_YEAR = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def parse_date(c: Column) -> Column:
    """Date of ``d.M.yyyy`` text (``02.01.2013`` and ``2.1.2013`` alike), else null.

    Impossible dates (``31.02.2014``), ISO text, padding and trailing text give
    null rather than an error, whatever the session's ANSI setting.
    """
    return F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "d.M.yyyy"))
