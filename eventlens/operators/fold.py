"""Running aggregates that the caller supplies.

An :class:`Aggregate` consists of four plain functions. Its state may be anything that can be
pickled and may differ from its result, as with an average that keeps a sum and a count.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.scan import _CHUNK, ROWS_PER_CHUNK, with_chunks

_STATE = "_state"


@dataclass(frozen=True)
class Aggregate:
    """``create`` a state, ``add`` a value to it, ``merge`` it with the state of the values that
    follow, and read the ``result`` of type ``result_type`` from it. Each function returns its
    outcome; ``add`` and ``merge`` may change and return the state that comes first."""

    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    result_type: str


AVERAGE = Aggregate(
    create=lambda: (0, 0),
    add=lambda state, value: (state[0] + value, state[1] + 1),
    merge=lambda state, later: (state[0] + later[0], state[1] + later[1]),
    result=lambda state: state[0] / state[1] if state[1] else None,
    result_type="double",
)


def _rows(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    return zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


def running_fold(df: DataFrame, aggregate: Aggregate, keys: Sequence[str] = ("id",), order: str = "seq",
                 value: str = "vc", out: str = "running_value", rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``out``: the result of ``aggregate`` over the key's values up to and including this row.

    Null values are not added, so they leave the result as it was; rows equal in ``order`` follow
    each other by value. ``order`` is integral and never null. A busy key is split by ranges of
    ``order``: every range is folded on its own, a walk over these states (one per key and range)
    merges what came before each range, and a second pass goes on from there. Rows pass through in
    sorted batches, so no task holds a whole key or range.
    """
    keys, columns = list(keys), df.columns
    place = [*keys, _CHUNK]
    chunked = with_chunks(df, order, rows_per_chunk=rows_per_chunk)
    place_type = T.StructType([*(df.schema[k] for k in keys), T.StructField(_CHUNK, T.LongType())])
    state_type = T.StructType([*place_type, T.StructField(_STATE, T.BinaryType())])

    def states(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(state_type.names, row, strict=True)) for row in found],
                                          schema=_arrow(state_type))

    def fold_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for *here, v in _rows(batch, [*place, value]):
                if here != last:
                    if last is not None:
                        done.append((*last, pickle.dumps(state)))
                    last, state = here, aggregate.create()
                if v is not None:
                    state = aggregate.add(state, v)
            yield states(done)
        if last is not None:
            yield states([(*last, pickle.dumps(state))])

    def states_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            found = []
            for *key, chunk, later in _rows(batch, state_type.names):
                if key != last:
                    last, state = key, aggregate.create()
                found.append((*key, chunk, pickle.dumps(state)))
                state = aggregate.merge(state, pickle.loads(later))
            yield states(found)

    result_type = T.StructType([*df.schema, T.StructField(out, T._parse_datatype_string(aggregate.result_type))])

    def fold_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, kind = None, _arrow(result_type).field(out).type
        for batch in batches:
            results = []
            for before, v in _rows(batch, [_STATE, value]):
                if before is not None:
                    state = pickle.loads(before)
                    continue
                if v is not None:
                    state = aggregate.add(state, v)
                results.append(aggregate.result(state))
            rows = batch.filter(batch.column(_STATE).is_null())
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), pa.array(results, kind)], names=[*columns, out])

    totals = (chunked.select(*place, order, value).repartition(*place).sortWithinPartitions(*place, order, value)
              .mapInArrow(fold_chunks, state_type))
    before = totals.repartition(*keys).sortWithinPartitions(*place).mapInArrow(states_before, state_type)
    # the state to start from travels as the first row of its range
    rows = chunked.unionByName(before, allowMissingColumns=True).repartition(*place)
    rows = rows.sortWithinPartitions(*place, F.col(_STATE).isNull(), order, value)
    return rows.mapInArrow(fold_rows, result_type)


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
