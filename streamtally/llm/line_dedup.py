"""Removal of boilerplate lines: lines that stand on too large a share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import stored, text_or_empty


def _host(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _line_key(line: Column) -> Column:
    """Lines are compared without the white space around them."""
    return F.xxhash64(F.trim(line, F.lit(" \t\r")))


def boilerplate(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                max_ratio: float = 0.1, min_pages: int = 5) -> DataFrame:
    """The boilerplate of every host that has some: ``host``, ``line_keys``.

    A page counts once for a line however often it repeats it.  A line is
    boilerplate when it stands on more than ``max_ratio`` of the host's pages,
    and on ``min_pages`` pages at least.  A host therefore has at most as many
    such lines as its pages have lines on average, divided by ``max_ratio``.
    """
    pages = docs.select(_host(host_col).alias("host"), text_or_empty(text_col).alias("body"))
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    written = F.filter(F.split("body", "\n"), lambda line: F.trim(line, F.lit(" \t\r")) != "")
    counts = (pages.select("host", F.explode(F.array_distinct(F.transform(written, _line_key))).alias("line_key"))
              .groupBy("host", "line_key").agg(F.count(F.lit(1)).alias("pages"))
              .filter(F.col("pages") >= min_pages))
    return (counts.join(totals, "host")
            .filter(F.col("pages") > max_ratio * F.col("host_pages"))
            .groupBy("host").agg(F.collect_list("line_key").alias("line_keys")))


def without_boilerplate(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                        max_ratio: float = 0.1, min_pages: int = 5) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text_col``, and two counts added.

    Adds ``n_lines`` (lines before) and ``n_dropped`` (lines taken out).  All
    rows and columns stay, also rows left without text (columns of these two names
    are replaced); the order of the other
    lines stays.  Empty lines are never boilerplate.  A null text stays null and
    has no lines.  A null host counts as the host with the empty name.  Rows
    given twice count as two pages.  An empty table gives an empty result.
    """
    # The stored table's size is known, so it is broadcast only while it is small.
    found = stored(boilerplate(docs, host_col, text_col, max_ratio, min_pages), "boilerplate")
    pages = docs.select(F.struct("*").alias("page"), _host(host_col).alias("host"), F.col(text_col).alias("body"))
    lines = F.split("body", "\n")
    rest = F.filter(lines, lambda line: ~F.array_contains("line_keys", _line_key(line)))
    cleaned = pages.join(found, "host", "left").select(
        "page", lines.alias("lines"), F.when(F.col("line_keys").isNull(), lines).otherwise(rest).alias("kept"))
    counts = {"n_lines": F.coalesce(F.array_size("lines"), F.lit(0)),
              "n_dropped": F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0))}
    columns = [F.array_join("kept", "\n").alias(c) if c == text_col else F.col("page")[c].alias(c)
               for c in docs.columns if c not in counts]
    return cleaned.select(*columns, *(value.alias(name) for name, value in counts.items()))
