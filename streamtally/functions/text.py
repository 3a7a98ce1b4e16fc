"""Word splitting and line-quality flags, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The words of a text, split on U+0020 only.

    An empty text is one empty word, a text of only spaces has none, and any
    other text drops its trailing spaces and splits on every space, so a double
    space yields an empty word.  Tabs, CR, LF, case and punctuation stay inside
    words.  A null text gives null (no words).  ``rtrim`` removes only U+0020.
    """
    trimmed = F.rtrim(text)
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when((trimmed == "") & (text != ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def is_blank(text: Column) -> Column:
    """Non-empty and made only of spaces and tabs."""
    return (text != "") & text.rlike("\\A[ \\t]+\\z")


def has_cr(text: Column) -> Column:
    """Contains a carriage return (U+000D)."""
    return F.instr(text, "\r") > 0


def has_tab(text: Column) -> Column:
    """Contains a tab (U+0009)."""
    return F.instr(text, "\t") > 0
