"""Triple-line parsing and interval-code arithmetic as built-in Spark expressions.

Everything here returns a ``Column`` so it runs inside whole-stage codegen; no
Python code is called per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed N-Triples line: subject, predicate and object terms, then an
# optional final dot. Group 1 is the subject, group 3 the object. Terms are
# IRIs in angle brackets or blank nodes; literals never match.
TRIPLE_PATTERN = r"^\s*(<[^>\s]*>|_:\S+)\s+(<[^>\s]*>)\s+(<[^>\s]*>|_:\S*[^\s.])\s*\.?\s*$"

# A line whose object is a quoted literal with an optional language tag or type:
# subject, predicate and literal. Nothing is tried twice, so long literals are safe.
LITERAL_PATTERN = (
    r"^\s*(<[^>\s]*>|_:\S+)\s+(<[^>\s]*>)\s+"
    r"(\"[^\"\\]*+(?:\\.[^\"\\]*+)*+\"(?:@[A-Za-z0-9-]+|\^\^<[^>\s]*>)?)\s*\.?\s*$"
)

# Lines that are skipped rather than quarantined: empty or white space only
# (space, tab, carriage return), and comments whose first non-blank is '#'.
BLANK_PATTERN = r"^[ \t\r]*$"
COMMENT_PATTERN = r"^[ \t\r]*#"

# Codes and interval bounds are BIGINT. With at most 62 bits the exclusive
# upper bound (code + 1) << (W - bits) still fits in a signed 64-bit value.
MAX_CODE_BITS = 62


def triple_subject(line: Column) -> Column:
    """Subject term of a well-formed line, or '' when the line does not match."""
    return F.regexp_extract(line, TRIPLE_PATTERN, 1)


def triple_predicate(line: Column) -> Column:
    """Predicate term of a well-formed line, or '' when the line does not match."""
    return F.regexp_extract(line, TRIPLE_PATTERN, 2)


def triple_object(line: Column) -> Column:
    """Object term of a well-formed line, or '' when the line does not match."""
    return F.regexp_extract(line, TRIPLE_PATTERN, 3)


def line_kind(line: Column) -> Column:
    """'triple', 'blank', 'comment' or 'malformed' for a raw source line."""
    return (
        F.when(line.rlike(TRIPLE_PATTERN), F.lit("triple"))
        .when(line.rlike(BLANK_PATTERN), F.lit("blank"))
        .when(line.rlike(COMMENT_PATTERN), F.lit("comment"))
        .otherwise(F.lit("malformed"))
    )


def bit_length(n: Column) -> Column:
    """Number of bits needed to write the positive integer ``n`` (1 -> 1, 2..3 -> 2, 4..7 -> 3)."""
    return F.length(F.bin(n.cast("long"))).cast("int")


def shift_left(value: Column, bits: Column) -> Column:
    """``value << bits`` on BIGINT with a column as the distance."""
    return F.call_function("shiftleft", value.cast("long"), bits.cast("int"))


def shift_right(value: Column, bits: Column) -> Column:
    """``value >> bits`` on BIGINT with a column as the distance."""
    return F.call_function("shiftright", value.cast("long"), bits.cast("int"))


def aligned_low(code: Column, bits: Column, width: Column) -> Column:
    """Left-align a ``bits``-long code to ``width`` bits: the interval's lower bound."""
    return shift_left(code, width - bits)


def interval_prefix(point: Column, bits: Column, width: Column) -> Column:
    """Lower bound of the ``bits``-long interval that contains ``point``.

    ``point`` lies in the interval ``[lo, hi)`` of a concept with ``bits`` bits
    exactly when this value equals ``lo``. It turns a range test into an
    equality, so containment can be answered with an equi-join.
    """
    shift = width - bits
    return shift_left(shift_right(point, shift), shift)
