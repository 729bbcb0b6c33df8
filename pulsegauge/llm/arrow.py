"""Row-wise Python steps over Arrow batches.

After every batch the memory that Arrow holds in reserve goes back to the system, because
Spark keeps its Python workers for the steps that follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows and bytes handed to a Python step at once; a longer row is a step of its own.
ROWS_PER_STEP = 1_000
BYTES_PER_STEP = 8 << 20


def steps(batch: pa.RecordBatch, rows: int, copies: int = 1) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows, halved as long as ``copies`` of their values are too large for one step."""
    for start in range(0, batch.num_rows, rows):
        todo = [batch.slice(start, rows)]
        while todo:
            part = todo.pop()
            if part.num_rows > 1 and copies * part.nbytes > BYTES_PER_STEP:
                half = part.num_rows // 2
                todo += [part.slice(half), part.slice(0, half)]
            else:
                yield part


def map_columns(
    df: DataFrame,
    columns: list[str],
    schema: str,
    step: Callable[..., list],
    rows: int = ROWS_PER_STEP,
) -> DataFrame:
    """Apply ``step`` to lists of column values, ``rows`` rows at a time.

    ``step`` gets one list per name in ``columns`` and returns one sequence per
    column of ``schema``, all of the same length.  Other columns of ``df`` are not read.
    """
    kind = _parse_datatype_string(schema)
    assert isinstance(kind, StructType)
    target = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, rows):
                made = step(*(part.column(i).to_pylist() for i in range(part.num_columns)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, type=field.type) for values, field in zip(made, target, strict=True)],
                    schema=target,
                )
            pa.default_memory_pool().release_unused()

    return df.select(*columns).mapInArrow(run, kind)


def add_columns(
    df: DataFrame, columns: list[str], schema: str, step: Callable[..., list], keep: list[str] | None = None
) -> DataFrame:
    """Like :func:`map_columns`, with the columns ``keep`` of ``df`` (all, if not given) in front of the new ones.

    A kept column with the name of a new one gives way to it.  A column that is
    both kept and read goes to Python once.
    """
    new = _parse_datatype_string(schema)
    kept = [name for name in (df.columns if keep is None else keep) if name not in new.names]
    target = to_arrow_schema(new)
    others = [name for name in columns if name not in kept]
    places = [kept.index(name) if name in kept else len(kept) + others.index(name) for name in columns]
    rows = ROWS_PER_STEP

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, rows, copies=2):  # kept values stay in memory beside those that the step reads
                made = step(*(part.column(place).to_pylist() for place in places))
                arrays = [pa.array(values, type=field.type) for values, field in zip(made, target, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *arrays], [*kept, *target.names])
            pa.default_memory_pool().release_unused()

    from_df = df.select(*kept, *(df[name].alias(f"_input_{i}") for i, name in enumerate(others)))
    return from_df.mapInArrow(run, StructType([*df.select(*kept).schema.fields, *new.fields]))
