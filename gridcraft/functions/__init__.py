"""Column expressions used across the pipelines."""

from gridcraft.functions.numbers import (
    choose, contains_or_false, decimal_comma_number, earliest_of, latest_of, null_token,
    plain_number_text, round_half_even, strip_prefix, to_number, with_plain_number_texts,
)
from gridcraft.functions.rules import classify, first_match, recode
from gridcraft.functions.timefmt import (
    format_time, hours_of_month, local_date, local_to_utc, local_wall_time, month_spine,
    month_start, parse_time, partition_texts,
)

__all__ = [
    "choose", "contains_or_false", "with_plain_number_texts", "decimal_comma_number", "earliest_of", "latest_of",
    "null_token", "plain_number_text", "round_half_even", "strip_prefix", "to_number",
    "classify", "first_match", "recode", "format_time", "hours_of_month", "local_date",
    "local_to_utc", "local_wall_time", "month_spine", "month_start", "parse_time",
    "partition_texts",
]
