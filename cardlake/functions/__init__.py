"""Column expressions: cleansing, validation, period parsing and money text.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from cardlake.functions.checks import (
    exact_digits, five_digit_zip, ten_digit_phone, valid_email,
)
from cardlake.functions.money import (
    dollars, dollars_with_separators, money, month_year_text, month_label,
)
from cardlake.functions.text import (
    add_area_code, compose_address, derive_time_id, digits_only, format_phone, lower_words, normalize_phone,
    pad_zip, split_city_words, title_case_words, year_month,
)

__all__ = [
    "exact_digits", "five_digit_zip", "ten_digit_phone", "valid_email",
    "dollars", "dollars_with_separators", "money", "month_year_text", "month_label",
    
    "add_area_code", "compose_address", "derive_time_id", "digits_only", "format_phone", "lower_words",
    "normalize_phone", "pad_zip", "split_city_words", "title_case_words", "year_month",
]
