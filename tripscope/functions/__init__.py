"""Column-level helpers shared by the operators."""

from tripscope.functions.airline import standardize_airline
from tripscope.functions.dates import iso_day, parse_date_text, whole_days_between
from tripscope.functions.joins import spread_join
from tripscope.functions.numeric import pct, pct_or_zero, round1, thousands
from tripscope.functions.text import (
    is_blank,
    is_null_token,
    latin1_text,
    normalize_code,
    null_if_token,
    strip_ws,
    title_case,
)

__all__ = [
    "iso_day", "is_blank", "is_null_token", "latin1_text", "normalize_code", "null_if_token",
    "parse_date_text", "pct", "pct_or_zero", "round1", "spread_join", "standardize_airline", "strip_ws",
    "thousands", "title_case", "whole_days_between",
]
