"""Column expressions shared by the operators: triple parsing and bit arithmetic."""

from hierarchy_engine.functions.terms import (
    BLANK_PATTERN,
    COMMENT_PATTERN,
    MAX_CODE_BITS,
    TRIPLE_PATTERN,
    aligned_low,
    bit_length,
    interval_prefix,
    line_kind,
    shift_left,
    shift_right,
    triple_object,
    triple_predicate,
    triple_subject,
)

__all__ = [
    "BLANK_PATTERN",
    "COMMENT_PATTERN",
    "MAX_CODE_BITS",
    "TRIPLE_PATTERN",
    "aligned_low",
    "bit_length",
    "interval_prefix",
    "line_kind",
    "shift_left",
    "shift_right",
    "triple_object",
    "triple_predicate",
    "triple_subject",
]
