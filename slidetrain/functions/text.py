"""String expressions that reproduce the text readers' field rules in Spark SQL.

All helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a JVM String.trim() removes: every code point up to U+0020.
_CTL = r"[\x00-\x20]"
_CTL_CHARS = "".join(map(chr, range(0x21)))
# A plain decimal field of the numeric CSV filter: sign, digits, optional
# point, at least one digit after it or in place of it.
PLAIN_DECIMAL = r"\A[-+]?[0-9]*\.?[0-9]+\z"
# A floating-point piece of an embedding vector: decimal with optional
# exponent, or NaN / Infinity, each with an optional sign.
FLOAT_PIECE = r"\A[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# An optionally signed ASCII decimal integer.
SIGNED_INT = r"\A[+-]?[0-9]+\z"
UNSIGNED_INT = r"\A[0-9]+\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ctl(c) -> Column:
    """Trim every character up to U+0020 from both ends (JVM ``trim`` semantics)."""
    return F.trim(col_of(c), F.lit(_CTL_CHARS))


def strip_trailing(c, sep: str) -> Column:
    """Drop trailing empty fields, as a JVM ``split`` without limit does."""
    return F.rtrim(col_of(c), F.lit(sep))


def split_fields(c, sep: str) -> Column:
    """Split on a single-character separator after dropping trailing empty fields."""
    return F.split(strip_trailing(c, sep), sep, -1)


def field(arr: Column, index: int) -> Column:
    """1-based element of an array, null when absent (never raises under ANSI)."""
    return F.try_element_at(arr, F.lit(index))


def parse_int32(c) -> Column:
    """Parse an optionally signed ASCII decimal integer, padded with characters up
    to U+0020, into a 32-bit int; null when malformed or out of range.

    One anchored regex decides the shape; ``try_cast`` (which trims the same
    padding) gives the value and turns overflow into null.
    """
    raw = col_of(c)
    return F.when(raw.rlike(rf"\A{_CTL}*[+-]?[0-9]+{_CTL}*\z"), raw.try_cast("int"))


def parse_int64(c) -> Column:
    """Like ``parse_int32`` for 64-bit integers."""
    raw = col_of(c)
    return F.when(raw.rlike(rf"\A{_CTL}*[+-]?[0-9]+{_CTL}*\z"), raw.try_cast("bigint"))


def parse_uint64(c) -> Column:
    """Parse a padded unsigned ASCII decimal integer into a bigint (null otherwise)."""
    raw = col_of(c)
    return F.when(raw.rlike(rf"\A{_CTL}*[0-9]+{_CTL}*\z"), raw.try_cast("bigint"))


def parse_float_piece(c) -> Column:
    """Nearest double of an already trimmed piece matching ``FLOAT_PIECE``."""
    c = col_of(c)
    return (F.when(c.rlike(r"\A[+-]?NaN\z"), F.lit(float("nan")))
            .when(c.rlike(r"\A\+?Infinity\z"), F.lit(float("inf")))
            .when(c == "-Infinity", F.lit(float("-inf")))
            .otherwise(c.try_cast("double")))


def is_blank(c) -> Column:
    """True for an empty line or one made only of characters up to U+0020."""
    return trim_ctl(c) == ""
