"""Date expansion and calendar series from day.month.year text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.dates import parse_date
from tablescope.operators.columns import col, present_double


def add_date_parts(df: DataFrame, column: str, prefix: str = "", date_name: str = "sale_date") -> DataFrame:
    """Append the parsed date and its int year, month and day; the text column stays.

    A projection: no join, no shuffle. Raises if an added name already exists,
    rather than producing two columns of one name.
    """
    names = [date_name, f"{prefix}year", f"{prefix}month", f"{prefix}day"]
    clash = [n for n in names if n in df.columns]
    if clash:
        raise ValueError(f"columns already exist: {clash}")
    d = parse_date(col(column))
    return df.select("*", d.alias(names[0])).withColumns({
        names[1]: F.year(names[0]).cast("int"),
        names[2]: F.month(names[0]).cast("int"),
        names[3]: F.dayofmonth(names[0]).cast("int"),
    })


def monthly_series(df: DataFrame, date_text: str, units: str, price: str) -> DataFrame:
    """Calendar-month series ``(month, n_rows, units, revenue)`` from date text.

    ``month`` is the first day of the month; rows whose date does not parse form
    one group with a null month. revenue sums price*units over rows with a
    present price (returns subtract) and is null when no row has one.
    """
    month = F.trunc(parse_date(col(date_text)), "month")
    p = present_double(df, price)
    return df.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(col(units).cast("double")).alias("units"),
        F.sum(p * col(units)).alias("revenue"),
    )
