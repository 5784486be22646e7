"""Form checks for contact data and request keys. NULL fails every check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions._col import as_col
from cardlake.functions.text import digits_only

# local part '@' domain '.' suffix; letters of any script, ASCII digits, '_', '.', '-'
EMAIL_PATTERN = r"\A[\p{L}0-9_.\-]+@[\p{L}0-9_.\-]+\.[\p{L}0-9_]+\z"


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def ten_digit_phone(c: Column | str) -> Column:
    """Exactly ten ASCII digits once every other character is removed."""
    return _false_if_null(F.length(digits_only(c)) == 10)


def exact_digits(c: Column | str, n: int) -> Column:
    """Exactly ``n`` ASCII digits and nothing else, not even a trailing line break."""
    return _false_if_null(as_col(c).rlike(r"\A[0-9]{%d}\z" % n))


def five_digit_zip(c: Column | str) -> Column:
    return exact_digits(c, 5)


def valid_email(c: Column | str) -> Column:
    """'local@domain.suffix', so '+', spaces and a missing suffix fail."""
    return _false_if_null(as_col(c).rlike(EMAIL_PATTERN))
