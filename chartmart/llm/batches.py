"""Moves between Arrow batches and lists in functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task holds few texts at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def column_bytes(batch: pa.RecordBatch | pa.Table, name: str) -> list[bytes | None]:
    """A text column as UTF-8 byte strings."""
    return batch[name].cast(pa.binary()).to_pylist()


def made(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A batch of the given lists or arrays; byte strings may fill text columns."""
    arrays = []
    for values, field in zip(columns, schema, strict=True):
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if not isinstance(values, pa.Array):
            text = pa.types.is_string(field.type)
            values = pa.array(values, pa.binary() if text else field.type)
        arrays.append(values.cast(field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def schemas(ddl: str, source: DataFrame | None = None, carry: tuple[str, ...] = ()) -> tuple[StructType, pa.Schema]:
    """Spark's and Arrow's schema of the columns in ``ddl`` and of the columns that
    are carried along from ``source``."""
    schema = StructType.fromDDL(ddl)
    for name in carry:
        schema.add(source.schema[name])
    return schema, to_arrow_schema(schema)
