"""Text cleansing expressions used by the loads and by profile edits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions._col import as_col

# Area code put in front of seven-character customer phones.
DEFAULT_AREA_CODE = "614"


def pad_zip(c: Column | str) -> Column:
    """Left-pad a ZIP code with '0' to five characters; longer values keep their first five."""
    return F.lpad(as_col(c), 5, "0")


def format_phone(c: Column | str) -> Column:
    """Lay out a phone as '(AAA)BBB-CCCC' from its first ten characters, without validation.

    Characters past the end are empty, so nine characters give '(AAA)BBB-CCC'; NULL stays NULL.
    """
    c = as_col(c)
    return F.concat(
        F.lit("("), F.substring(c, 1, 3), F.lit(")"), F.substring(c, 4, 3),
        F.lit("-"), F.substring(c, 7, 4),
    )


def digits_only(c: Column | str) -> Column:
    """Remove every character that is not an ASCII digit."""
    return F.regexp_replace(as_col(c), "[^0-9]", "")


def normalize_phone(c: Column | str) -> Column:
    """A free-text phone as '(AAA)BBB-CCCC' from its digits alone ('202.555.0143' gives '(202)555-0143')."""
    return format_phone(digits_only(c))


def add_area_code(c: Column | str, area_code: str = DEFAULT_AREA_CODE) -> Column:
    """Prefix a seven-character phone with an area code; other values are unchanged."""
    c = as_col(c)
    return F.when(F.length(c) == 7, F.concat(F.lit(area_code), c)).otherwise(c)


def derive_time_id(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The 'yyyyMMdd' date key, without a calendar check; NULL when any part is NULL."""
    return F.concat(
        as_col(year).cast("string"),
        F.lpad(as_col(month).cast("string"), 2, "0"),
        F.lpad(as_col(day).cast("string"), 2, "0"),
    )


def year_month(year: Column | str, month: Column | str) -> Column:
    """YEAR * 100 + MONTH as an INT month key."""
    return (as_col(year) * 100 + as_col(month)).cast("int")


def title_case_words(c: Column | str) -> Column:
    """Upper-case the first character of each space-separated word and lower-case the rest.

    Hyphens and apostrophes do not start a word; spaces are kept as they are.
    """
    return F.initcap(as_col(c))


def lower_words(c: Column | str) -> Column:
    return F.lower(as_col(c))


def compose_address(apt: Column | str, street: Column | str) -> Column:
    """Apartment, one space, street; NULL parts are skipped and both NULL give ''."""
    return F.concat_ws(" ", as_col(apt), as_col(street))


def split_city_words(c: Column | str) -> Column:
    """Put a space between an ASCII lower-case letter and a directly following capital."""
    return F.regexp_replace(as_col(c), "([a-z])([A-Z])", "$1 $2")
