"""Native column expressions for cleaning and typing the film sources."""

from cinelake.functions.columns import (
    SENTINEL,
    TRAILING_YEAR,
    digits_only,
    epoch_timestamp,
    exact_decimal,
    exact_integer,
    flag,
    round_half_up_ratio,
    split_literal,
    title_without_year,
    trailing_year,
    trim_space,
    utc_day,
    whole_number,
)

__all__ = [
    "SENTINEL",
    "TRAILING_YEAR",
    "digits_only",
    "epoch_timestamp",
    "exact_decimal",
    "exact_integer",
    "flag",
    "round_half_up_ratio",
    "split_literal",
    "title_without_year",
    "trailing_year",
    "trim_space",
    "utc_day",
    "whole_number",
]
