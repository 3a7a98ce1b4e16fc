"""Approximate aggregates for open key spaces: distinct counts, quantiles, heavy hitters.

All of them merge partial summaries, so work is spread over tasks whatever
the key skew: HyperLogLog++ for distinct counts, Greenwald-Khanna summaries
for quantiles, and Misra-Gries summaries for the most frequent words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.operators.ranking import top_k

# The partition summaries run in Python workers; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
# Counters kept per partition summary; the count error is at most N / (k + 1).
HEAVY_HITTER_COUNTERS = 4_000


def approx_distinct(df: DataFrame, group: Column, col: str, out: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """(window_end, out): HyperLogLog++ estimate of distinct ``col`` per group (1% standard error)."""
    return df.groupBy(group.alias("window_end")).agg(
        F.approx_count_distinct(col, rsd).alias(out))


def score_quantiles(scored: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(page_id, messages, p50, p90): exact counts, approximate median and 90th percentile.

    Each returned value is one of the page's scores whose rank is within
    messages / accuracy of the requested one.
    """
    return (scored.groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"))
            .select("page_id", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["word"].value_counts()
            summary = summary.add(counts, fill_value=0) if len(summary) else counts
            if len(summary) > 4 * counters:
                summary = _prune(summary, counters)
        summary = _prune(summary, counters)
        yield pd.DataFrame({"word": summary.index.astype(object), "n": summary.values.astype("int64")})
    return summarize


def _prune(summary: pd.Series, counters: int) -> pd.Series:
    """Keep the counters largest counts minus the next largest one (a Misra-Gries summary).

    Words whose count falls to zero stay, so that equally rare words still fill a list.
    """
    if len(summary) <= counters:
        return summary
    # Ties are broken by word so that a retried task builds the same summary.
    ordered = summary.sort_index().sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[counters]
    return ordered.iloc[:counters] - cut


def heavy_hitters(words: DataFrame, k: int = 10, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """(rank, word, n): the k most frequent words with n under-counted by at most N / (counters + 1).

    Each partition builds a Misra-Gries summary of its words in Arrow batches;
    summaries are merged by summing counts per word, which keeps the same
    error bound (mergeable summaries), so only counters rows per partition
    are shuffled however large the vocabulary.
    """
    summaries = words.select("word").mapInPandas(_misra_gries(counters), "word string, n long")
    merged = summaries.groupBy("word").agg(F.sum("n").alias("n"))
    return top_k(merged, [F.col("n").desc(), F.col("word").asc()], k).select("rank", "word", "n")
