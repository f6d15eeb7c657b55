"""Row-wise Arrow processing of one column."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

Values = Sequence
#: Rows handed to a function at once, so that working memory stays small beside the texts.
SLICE = 1000


def derive(rows: DataFrame, source: str, columns: str, prepare: Callable[[], Callable[[list], list[Values]]]) -> DataFrame:
    """The rows without `source`, plus the new columns (a DDL string) computed from it.

    `prepare` runs once per task, for example to load a model, and returns a function from
    a list of values (nulls as None) to one sequence per new column.  Columns of the rows
    that a new column's name would repeat are replaced.
    """
    added = StructType.fromDDL(columns)
    replaced = {name.lower() for name in (source, *added.names)}  # as Spark compares names
    kept = [f for f in rows.schema.fields if f.name.lower() not in replaced]
    names = [f.name for f in kept]
    schema = StructType([StructField(f"c{i}", f.dataType) for i, f in enumerate(kept + added.fields)])  # a name may have a dot

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        target = to_arrow_schema(schema)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                results = compute(part.column(len(names)).to_pylist())
                made = [pa.array(v, target.field(len(names) + i).type) for i, v in enumerate(results)]
                old = [part.column(i).cast(target.field(i).type) for i in range(len(names))]
                yield pa.RecordBatch.from_arrays(old + made, schema=target)

    given = rows.select(*[F.col(f"`{n}`").alias(f"c{i}") for i, n in enumerate((*names, source))])
    return given.mapInArrow(run, schema).toDF(*names, *added.names)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal keys in sorted batches, one table each, whatever batches they span."""
    open_run: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else []
        for start, end in zip(edges, edges[1:]):
            if open_run and keys[start] != last:
                yield pa.Table.from_batches(open_run)
                open_run = []
            open_run.append(batch.slice(start, end - start))
            last = keys[start]
    if open_run:
        yield pa.Table.from_batches(open_run)
