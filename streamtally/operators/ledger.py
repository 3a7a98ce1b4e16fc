"""A ledger of the topic offsets that were read, kept as ranges.

Offsets of a partition mostly follow each other, so the ledger grows with the
gaps in a topic and not with its records.  It is kept in the state of a stream,
one entry per partition and block of offsets: a busy partition is spread over
as many tasks as it has active blocks, and old blocks are not touched again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.sources.topics import RECORD_ID

try:
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
except ImportError:
    StatefulProcessor = object
    StatefulProcessorHandle = object

# The processor runs in Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Offsets in one entry of the ledger.
BLOCK = 1 << 16

STATE = "ranges"
RANGES = T.StructType([T.StructField(c, T.ArrayType(T.LongType())) for c in ("first", "last", "copies")])


def merged_ranges(first: np.ndarray, last: np.ndarray, copies: np.ndarray,
                  offsets: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Add ``offsets`` to sorted ranges.

    Returns which of them are new (the first of each that no range holds), and
    the ranges with them: first and last offset and the number of copies met.
    """
    distinct, at, rows = np.unique(offsets, return_index=True, return_counts=True)
    place = np.searchsorted(first, distinct, side="right") - 1
    held = place >= 0
    held[held] = distinct[held] <= last[place[held]]
    is_new = np.zeros(len(offsets), bool)
    is_new[at[~held]] = True
    copies = copies.copy()
    np.add.at(copies, place[held], rows[held])
    starts = np.concatenate([first, distinct[~held]])
    ends = np.concatenate([last, distinct[~held]])
    copies = np.concatenate([copies, rows[~held] - 1])
    order = np.argsort(starts)
    starts, ends, copies = starts[order], ends[order], copies[order]
    begins = np.flatnonzero(np.append(True, starts[1:] > ends[:-1] + 1))
    return is_new, (starts[begins], ends[np.append(begins[1:], len(ends)) - 1], np.add.reduceat(copies, begins))


class _Ledger(StatefulProcessor):
    def __init__(self, columns: list[str]) -> None:
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(STATE, RANGES)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = self.state.get()
        ranges = tuple(np.array(c, np.int64) for c in (held or ([], [], [])))
        for chunk in rows:
            is_new, ranges = merged_ranges(*ranges, chunk["offset"].to_numpy())
            yield chunk.loc[is_new, self.columns]
        self.state.update(tuple(c.tolist() for c in ranges))

    def close(self) -> None:
        pass


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """(topic, partition, first_offset, last_offset, copies, missing_before), joined where blocks meet.

    ``ranges`` are (topic, partition, first, last, copies), one row for each gap in a block.
    """
    in_order = Window.partitionBy("topic", "partition").orderBy("first")
    begins = (F.col("first") != F.lag("last").over(in_order) + 1) | F.lag("last").over(in_order).isNull()
    whole = (ranges.withColumn("begins", begins.cast("long")).withColumn("nth", F.sum("begins").over(in_order))
             .groupBy("topic", "partition", "nth")
             .agg(F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.sum("copies").alias("copies")))
    before = F.lag("last_offset").over(Window.partitionBy("topic", "partition").orderBy("first_offset"))
    return whole.select("topic", "partition", "first_offset", "last_offset", "copies",
                        F.coalesce(F.col("first_offset") - before - 1, F.lit(0)).alias("missing_before"))


def new_records(stream: DataFrame) -> DataFrame:
    """The rows of a topic stream whose offset was not read before, each (topic, partition, offset) once.

    The state must be kept in RocksDB (see ``streamtally.session``).
    """
    columns = stream.columns
    moments = [f.name for f in stream.schema if isinstance(f.dataType, T.TimestampType)]
    # Times go through Python as numbers, which no time zone changes.
    plain = stream.withColumns({c: F.unix_micros(c) for c in moments}).withColumn("block", F.floor(F.col("offset") / BLOCK))
    out = T.StructType([plain.schema[c] for c in columns])
    fresh = plain.groupBy("topic", "partition", "block").transformWithStateInPandas(
        statefulProcessor=_Ledger(columns), outputStructType=out, outputMode="Append", timeMode="None")
    return fresh.withColumns({c: F.timestamp_micros(c) for c in moments})
