"""Column expressions for tokenizing and validating text lines.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 (controls and the space), the set that the
# classic Java String.trim() removes.
_CTRL_TRIM = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# An integer token: optional minus sign and ASCII digits, nothing else.
_INTEGER = r"\A-?[0-9]+\z"

# A decimal token: optional sign, digits, optional fraction, optional exponent.
_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# White space that separates the two ids of an edge line: space, tab, line
# feed, vertical tab, form feed and carriage return.
_EDGE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def trim_control(col: Column) -> Column:
    """Strip leading and trailing characters at or below U+0020."""
    return F.regexp_replace(col, _CTRL_TRIM, "")


def split_commas(line: Column) -> Column:
    """Split on every comma and drop trailing empty tokens.

    A line without any non-empty token gives one empty token, so it still has
    a (blank) first field and fails every format rule that needs one.
    """
    return F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)


def split_edge_tokens(line: Column) -> Column:
    """Maximal runs of non-white-space characters of an edge line."""
    stripped = F.regexp_replace(line, "\\A" + _EDGE_SPACE + "|" + _EDGE_SPACE + "\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, _EDGE_SPACE, -1)
    )


def is_integer_token(tok: Column) -> Column:
    """True when ``tok`` is an optional minus and digits that fit in 64 bits."""
    return F.coalesce(tok.rlike(_INTEGER) & tok.try_cast("bigint").isNotNull(), F.lit(False))


def parse_integer(tok: Column) -> Column:
    return F.when(tok.rlike(_INTEGER), tok.try_cast("bigint"))


def is_decimal_token(tok: Column) -> Column:
    """True when ``tok``, trimmed of control characters, is a decimal number."""
    return F.coalesce(trim_control(tok).rlike(_DECIMAL), F.lit(False))


def parse_decimal(tok: Column) -> Column:
    trimmed = trim_control(tok)
    return F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))


def all_integers(tokens: Column) -> Column:
    """True when every element of an array of strings is an integer token."""
    return F.forall(tokens, lambda t: is_integer_token(t))


def all_decimals(tokens: Column) -> Column:
    """True when every element of an array of strings is a decimal token."""
    return F.forall(tokens, lambda t: is_decimal_token(t))


def plain_decimal(col: Column) -> Column:
    """A double as plain decimal text: the shortest digits that read back to the
    same double, never in exponent notation, with at least one digit after the
    point (``1.0``, ``0.6``, ``0.0001``)."""
    text = col.cast("string")
    pattern = r"\A(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z"
    sign = F.regexp_extract(text, pattern, 1)
    lead = F.regexp_extract(text, pattern, 2)
    frac = F.regexp_replace(F.regexp_extract(text, pattern, 3), "0+\\z", "")
    exp = F.regexp_extract(text, pattern, 4).try_cast("int")
    digits = F.concat(lead, frac)
    n_digits = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    int_len = exp + 1
    big_int = F.when(
        n_digits <= int_len, F.concat(digits, F.repeat(F.lit("0"), int_len - n_digits))
    ).otherwise(digits.substr(F.lit(1), int_len))
    big_frac = F.when(n_digits <= int_len, F.lit("0")).otherwise(
        digits.substr(int_len + 1, n_digits)
    )
    big = F.concat(sign, big_int, F.lit("."), big_frac)
    return F.when(~text.contains("E"), text).when(exp < 0, small).otherwise(big)
