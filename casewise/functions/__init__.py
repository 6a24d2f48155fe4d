"""Column builders: native Spark expressions shared by the operators."""

from casewise.functions.dates import age_years, duration_days, months_before, parse_date
from casewise.functions.text import (
    collapse_spaces,
    flag_when,
    full_name,
    matches_pattern,
    normalize_indictment,
    normalized_street,
    null_if_token,
    sorted_set,
)

__all__ = [
    "age_years",
    "collapse_spaces",
    "duration_days",
    "flag_when",
    "full_name",
    "matches_pattern",
    "months_before",
    "normalize_indictment",
    "normalized_street",
    "null_if_token",
    "parse_date",
    "sorted_set",
]
