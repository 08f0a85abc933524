"""Column expressions shared by the operators (all built-in Spark functions)."""

from laborpulse.functions.columns import (
    bucket_condition,
    is_whole_number,
    is_decimal_number,
    other_condition,
    percent,
    round_half_up,
    strict_double,
    strict_int,
    strict_long,
)

__all__ = [
    "bucket_condition",
    "is_decimal_number",
    "is_whole_number",
    "other_condition",
    "percent",
    "round_half_up",
    "strict_double",
    "strict_int",
    "strict_long",
]
