"""Column expressions on whole texts that several corpus jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: the space and the control characters 0x09 to 0x0D.
BLANKS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def spaced(text: Column) -> Column:
    """A text with every blank character turned into a space; empty for a null text."""
    out = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        out = F.replace(out, F.lit(blank), F.lit(" "))
    return out


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    # A split at one plain character needs no pattern matching.
    return F.array_remove(F.split(spaced(text), " "), "")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for a null text."""
    return F.size(words(text)).cast("long")
