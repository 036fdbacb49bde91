"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it
runs inside the JVM and stays within whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal or scientific-notation number, after outer whitespace is
# removed: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters stripped from both ends of a value field: space, tab, carriage
# return, line feed, form feed and vertical tab.
OUTER_WHITESPACE = " \t\r\n\f\u000b"

INFINITY = float("inf")


def strip_outer(text: Column) -> Column:
    """Remove outer whitespace, carriage returns included."""
    return F.trim(text, F.lit(OUTER_WHITESPACE))


def is_finite(value: Column) -> Column:
    """True for a value that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(INFINITY))


def number_or_null(text: Column) -> Column:
    """Parse stripped number text to a double, null unless it is a finite number."""
    parsed = F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))
    return F.when(is_finite(parsed), parsed)


def require_finite(value: Column, what: str = "value") -> Column:
    """Pass ``value`` through, failing the job on NaN or an infinite value."""
    return F.when(
        value.isNotNull() & ~is_finite(value),
        F.raise_error(F.concat(F.lit(f"non-finite {what}: "), value.cast("string"))),
    ).otherwise(value)


def guard(ok: Column, message: Column) -> Column:
    """A filter predicate that is true when ``ok`` holds and fails the job otherwise.

    Used as ``df.filter(guard(...))``: a filter is never pruned away, so the
    check runs whatever columns a caller later selects.
    """
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))


def python_mod(a: Column, w: Column) -> Column:
    """Floating remainder whose sign follows the divisor, as Python's ``%``."""
    m = a % w
    return F.when((m != 0) & ((m < 0) != (w < 0)), m + w).otherwise(m)


def floor_quotient(a: Column, w: Column) -> Column:
    """Python's float floor division ``a // w`` as a BIGINT.

    ``round((a - a mod w) / w)``: the remainder is exact, so the quotient is
    within a few ulps of an integer and rounding recovers it. This differs from
    ``floor(a / w)``, which rounds the quotient first (``1.0 // 0.1`` is 9).
    """
    return F.rint((a - python_mod(a, w)) / w).cast("bigint")


def equal_width_bin(value: Column, lo: Column, width: Column) -> Column:
    """Equal-width bin measured from ``lo``; a zero width puts every value in bin 0.

    The maximum may land in bin ``bins`` (one past the last) when the width
    rounds down; callers keep that bin or fold it into the last one.
    """
    return (
        F.when(value.isNull(), F.lit(None).cast("int"))
        .when(width == 0, F.lit(0))
        .otherwise(floor_quotient(value - lo, width).cast("int"))
    )


def whitespace_tokens(text: Column) -> Column:
    """Tokens of a line split on runs of whitespace, outer whitespace ignored."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def tokens_to_vector(tokens: Column, what: str, line: Column) -> Column:
    """Cast number tokens to ``array<double>``, failing the job on any other token."""
    bad = F.exists(tokens, lambda t: ~t.rlike(NUMBER_PATTERN))
    vector = F.transform(tokens, lambda t: t.cast("double"))
    return F.when(
        bad, F.raise_error(F.concat(F.lit(f"non-numeric token in {what}: "), line))
    ).otherwise(vector)
