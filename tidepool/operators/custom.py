"""User-supplied logic: per-task setup and user aggregates.

These are the slow path, for logic no built-in expression covers.  They run
in Python over Arrow batches, and each is bounded: a mapped partition is
streamed batch by batch, and a user aggregate first folds each key within
each input partition, so a hot key is merged from one small partial state
per partition instead of being gathered in one place.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

STATES_PER_TASK = 100_000


def map_with_setup(df: DataFrame, setup: Callable[[], Any], fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                   schema: StructType | str, teardown: Callable[[Any], None] | None = None) -> DataFrame:
    """Apply ``fn(resource, batch)`` to every Arrow batch; ``setup`` runs once per task and ``teardown`` at its end."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        res = setup()
        try:
            for b in batches:
                yield fn(res, b)
        finally:
            if teardown is not None:
                teardown(res)
    return df.mapInPandas(run, schema)


def custom_aggregate(df: DataFrame, keys: Sequence[str], create: Callable[[], Any],
                     add: Callable[[Any, pd.DataFrame], Any], merge: Callable[[Any, Any], Any],
                     result: Callable[[Any], Any], out: str, out_type: str) -> DataFrame:
    """A user aggregate with create / add / merge / result functions, partial then final.

    States must be JSON-serialisable.  Each task folds its rows (``add``) before
    anything is shuffled, so a hot key sends one state per task.  The states of
    a key are then merged and finished.  A task that meets very many keys sends
    what it has and starts anew, so its memory stays bounded.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, Any] = {}

        def folded() -> pd.DataFrame:
            rows = pd.DataFrame(list(states), columns=keys, dtype=object)
            return rows.assign(__state=[json.dumps(s) for s in states.values()])
        for batch in batches:
            for key, rows in batch.groupby(keys, dropna=False, sort=False):
                key = tuple(None if pd.isna(k) else k for k in key)
                states[key] = add(states[key] if key in states else create(), rows)
            if len(states) > STATES_PER_TASK:
                yield folded()
                states = {}
        yield folded()

    parts = df.mapInPandas(partial, StructType(key_fields + [StructField("__state", StringType())]))
    final_schema = StructType(key_fields + [StructField(out, _parse_type(out_type))])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        state = create()
        for s in pdf["__state"]:
            state = merge(state, json.loads(s))
        return pdf[keys].head(1).assign(**{out: [result(state)]})

    return parts.groupBy(*keys).applyInPandas(final, final_schema)


def _parse_type(name: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(name)
