"""Money as DECIMAL(18,2) and its text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions._col import as_col

MONEY_TYPE = "decimal(18,2)"


def money(c: Column | str) -> Column:
    """The amount as DECIMAL(18,2), so sums are exact and independent of partitioning."""
    return as_col(c).cast(MONEY_TYPE)


def dollars(c: Column | str) -> Column:
    """'$' and the amount with two decimals and no separators ('$430.94', '$-5.00')."""
    return F.concat(F.lit("$"), money(c).cast("string"))


def dollars_with_separators(c: Column | str) -> Column:
    """'$' and the amount with comma thousands separators ('$5,633.07')."""
    return F.concat(F.lit("$"), F.format_number(money(c), 2))


def month_year_text(ym: Column | str) -> Column:
    """A YEAR_MONTH key as 'MM-YYYY'."""
    ym = as_col(ym)
    return F.concat(F.lpad((ym % 100).cast("string"), 2, "0"), F.lit("-"), (ym / 100).cast("int").cast("string"))


def month_label(ym: Column | str) -> Column:
    """A YEAR_MONTH key as 'YYYY-MM'."""
    ym = as_col(ym)
    return F.concat((ym / 100).cast("int").cast("string"), F.lit("-"), F.lpad((ym % 100).cast("string"), 2, "0"))
