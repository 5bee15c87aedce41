"""Scalar column functions for parsing and cleaning export text."""

from crashlake.functions.parsing import (
    NUMERIC_PATTERN,
    blank_to_null,
    is_strict_us_timestamp,
    iso_local_timestamp,
    label_or_sentinel,
    number_label,
    numeric_or_null,
    numeric_or_sentinel,
    strict_us_timestamp,
    truncated_int_or_sentinel,
)

__all__ = [
    "NUMERIC_PATTERN",
    "blank_to_null",
    "is_strict_us_timestamp",
    "iso_local_timestamp",
    "label_or_sentinel",
    "number_label",
    "numeric_or_null",
    "numeric_or_sentinel",
    "strict_us_timestamp",
    "truncated_int_or_sentinel",
]
