"""Words of a text as column expressions.

A word is a maximal run of characters other than space and the control
characters tab to carriage return; NULL texts have no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = "[\\x20\\x09-\\x0D]+"


def stripped(text: Column) -> Column:
    """The text without blanks at its ends; empty for NULL."""
    return F.coalesce(F.btrim(text, F.lit(BLANKS)), F.lit(""))


def words_of(text: Column) -> Column:
    """Array of the text's words."""
    inner = stripped(text)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, BLANK_RUN))


def word_count(text: Column) -> Column:
    """Number of words (long)."""
    return F.size(words_of(text)).cast("long")
