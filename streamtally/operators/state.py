"""User-defined keyed state folded over a stream, optionally seeded with initial state.

``keyed_state_fold`` runs a fold function per key and micro-batch with
``transformWithStateInPandas``: the key's new rows arrive as an iterator of
Arrow batches (never as one unbounded group), the state lives in the state
store and the checkpoint, and initial state is read once when the query
starts without a checkpoint.  A row is emitted for each key with input in a
micro-batch, carrying the key's new state.

Folds whose states can be merged run over whole Arrow batches before the
shuffle, and the state step then passes plain rows (``transformWithState``): a
pandas frame for each key would cost far more than the fold itself.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T

try:
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
except ImportError:
    StatefulProcessor = object
    StatefulProcessorHandle = object

# The processor runs in Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fold = Callable[[object, pd.DataFrame], object]
Merge = Callable[[object, object], object]
#: The partial state of each key, from a chunk's rows and the name of its key column.
FoldGroups = Callable[[pd.DataFrame, str], pd.Series]


def sum_fold(column: str) -> Fold:
    """Fold that adds the batch's ``column`` values to a numeric state."""
    def fold(state, rows: pd.DataFrame):
        return (0.0 if state is None else state) + float(rows[column].sum())
    return fold


def sum_groups(column: str) -> FoldGroups:
    """``sum_fold`` of every key in a chunk at once."""
    return lambda rows, key: rows.groupby(key, dropna=False, sort=False)[column].sum().astype(float)


class _FoldProcessor(StatefulProcessor):
    def __init__(self, key: str, state_name: str, state_type: T.DataType, fold: Fold):
        self.key = key
        self.state_name = state_name
        self.state_type = state_type
        self.fold = fold

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = T.StructType([T.StructField(self.state_name, self.state_type)])
        self.state = handle.getValueState("fold_state", schema)

    def _current(self):
        # get() returns None for a key without state: one call to the state store, not two.
        value = self.state.get()
        return None if value is None else value[0]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        current = self._current()
        for chunk in rows:
            current = self.fold(current, chunk)
        if current is None:
            self.state.clear()
        else:
            self.state.update((current,))
            yield pd.DataFrame({self.key: [key[0]], self.state_name: [current]})

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.state.update((initialState[self.state_name].iloc[0],))

    def close(self) -> None:
        pass


class _MergeProcessor(_FoldProcessor):
    """Merges partial states, which arrive as plain rows, into the state of each key."""

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        current = self._current()
        for row in rows:
            current = row[1] if current is None else self.fold(current, row[1])
        if current is None:
            self.state.clear()
        else:
            self.state.update((current,))
            yield Row(**{self.key: key[0], self.state_name: current})

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        self.state.update((initialState[self.state_name],))


def _partial_states(key: str, fold: Fold, fold_groups: FoldGroups | None, state_name: str):
    """Fold the rows of each key within an Arrow batch, wherever they lie."""
    def partial(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            if fold_groups is not None:
                yield fold_groups(chunk, key).rename_axis(key).reset_index(name=state_name)
                continue
            states = [(k, fold(None, rows)) for k, rows in chunk.groupby(key, dropna=False, sort=False)]
            yield pd.DataFrame([s for s in states if s[1] is not None], columns=[key, state_name])
    return partial


def keyed_state_fold(stream: DataFrame, key: str, fold: Fold, state_name: str, state_type: T.DataType,
                     initial: DataFrame | None = None, merge: Merge | None = None,
                     fold_groups: FoldGroups | None = None) -> DataFrame:
    """(key, state_name) after each micro-batch, for keys with input in it.

    ``fold(state, rows)`` gets the previous state (None for a new key) and a
    pandas chunk of the key's new rows, and returns the new state, or None to
    forget the key, which then has no row in this micro-batch; it may be
    called several times per micro-batch when the key has many rows.

    With ``merge(state, other)``, for folds whose states can be combined, rows
    are folded before the shuffle too: a hot key is then spread over all tasks,
    and only its partial states meet in one.  ``fold_groups(rows, key)`` may then
    fold all keys of a chunk at once, which matters when most keys have few rows.
    """
    out = T.StructType([T.StructField(key, stream.schema[key].dataType),
                        T.StructField(state_name, state_type)])
    init = initial.select(key, state_name).groupBy(key) if initial is not None else None
    settings = {"outputStructType": out, "outputMode": "Update", "timeMode": "None", "initialState": init}
    if merge is None:
        return stream.groupBy(key).transformWithStateInPandas(
            statefulProcessor=_FoldProcessor(key, state_name, state_type, fold), **settings)
    partial = stream.mapInPandas(_partial_states(key, fold, fold_groups, state_name), out)
    return partial.groupBy(key).transformWithState(
        statefulProcessor=_MergeProcessor(key, state_name, state_type, merge), **settings)
