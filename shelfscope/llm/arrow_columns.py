"""Adding columns that Arrow batches of text are needed for, with bounded memory per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
ARROW_TYPES = {
    "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64(),
    "double": pa.float64(), "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64()),
    "array<bigint>": pa.list_(pa.int64()), "array<float>": pa.list_(pa.float32()),
}


def slices(batch: pa.RecordBatch, column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``block_bytes`` bytes or elements of ``column``, one row at least."""
    values = batch.column(column)
    length = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = pc.fill_null(length, 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def unused_names(df: DataFrame, n: int) -> list[str]:
    """Names for ``n`` passing columns that no column of ``df`` bears."""
    longest = max((len(c) for c in df.columns), default=0)
    return [f"_{i}".ljust(longest + 1, "_") for i in range(n)]


def with_arrow_columns(
    df: DataFrame,
    column: str,
    added: str,
    make: Callable[[], Callable[[pa.Array], list]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Append columns computed from one string, binary or array column, as ``withColumn`` would.

    ``added`` is a DDL schema of the new columns. ``make`` runs once per task and returns the
    function that turns an Arrow array of ``column`` into one array or sequence per new column.
    Columns of ``df`` that bear a new column's name (in any case) are replaced. ``keep`` names the
    columns to carry along; all when omitted. Values reach the function in blocks of some
    megabytes, so one batch of very long texts does not multiply in memory. Columns of types beyond
    ``ARROW_TYPES`` have to come as Arrow arrays.
    """
    new = StructType.fromDDL(added)
    taken = {n.lower() for n in new.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = unused_names(df, 1)[0]
    work = df.select(F.col(f"`{column}`").alias(source), *[F.col(f"`{c}`") for c in kept])
    types = [ARROW_TYPES.get(f.dataType.simpleString()) for f in new.fields]
    schema = StructType([*work.schema.fields[1:], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, source):
                values = compute(part.column(0))
                made = [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *made], names=[*kept, *new.names])

    return work.mapInArrow(run, schema)
