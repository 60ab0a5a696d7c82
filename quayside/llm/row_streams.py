"""Python generators over the rows of sorted partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

ROWS_AT_ONCE = 1024


def stream_rows(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """``function`` over each partition of ``rows`` as one stream of tuples, in order.

    Only the rows of one Arrow batch and what the function keeps are in memory, so a group of
    any length can pass through.
    """
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))
        results = function(row for part in slices for row in zip(*(column.to_pylist() for column in part.columns)))
        while some := list(islice(results, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), out.types)], schema=out)

    return rows.mapInArrow(run, schema)
