"""Synthetic behavior messages for load and pipeline tests.

Each message is derived from an id and a seed through MD5, so the output is
the same however the ids are partitioned and however often a task is
retried.  Fields follow the producer's ranges: page1..page<pages>, clicks
1..5, stay minutes in [0, 5), like flag 1, 0 or -1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGES = 100
MAX_CLICKS = 5
MAX_STAY = 5


def _word(h: Column, i: int) -> Column:
    """The i-th 32-bit word (0..3) of a hex MD5 digest, as a non-negative BIGINT."""
    return F.conv(F.substring(h, 8 * i + 1, 8), 16, 10).cast("long")


def synthetic_behavior(ids: DataFrame, id_col: str, seed: int = 42, pages: int = PAGES) -> DataFrame:
    """(id, page_id, clicks, stay_minutes, like_flag) for every row of ``ids``."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return ids.select(
        F.col(id_col).alias("id"),
        F.concat(F.lit("page"), (_word(h, 0) % pages + 1).cast("string")).alias("page_id"),
        (_word(h, 1) % MAX_CLICKS + 1).alias("clicks"),
        (_word(h, 2) / F.lit(4294967296.0) * MAX_STAY).alias("stay_minutes"),
        (F.lit(1) - _word(h, 3) % 3).alias("like_flag"))
