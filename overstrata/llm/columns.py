"""Helpers for referencing user columns safely and adding columns computed with NumPy in tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode

from overstrata.functions.sql import quoted
from overstrata.llm.arrays import CHUNK_SIZE, Columns, chunk_slices

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(quoted(name))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with user columns."""
    return f"_{uuid.uuid4().hex}"


def add_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of a text or array column.

    Only ``source`` is sent to Python. Existing columns with the same names are replaced.
    Each Arrow batch is copied several times in transit, so this sets a session-wide batch size
    limit of 8 MB unless one is already configured.
    """

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch, chunk_size):
                computed = compute(batch[chunk])
                yield pa.StructArray.from_arrays(
                    list(computed.values()), list(computed)
                )

    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, "8m")
    compute_udf = arrow_udf(compute_batches, schema)
    struct_col = temp_column_name()
    # Wrap the UDF in explode so it runs once, however many filters and columns use its result.
    with_struct = df.withColumn(struct_col, explode(array(compute_udf(source))))
    fields = {name: col(struct_col)[name] for name in compute_udf.returnType.names}
    return with_struct.withColumns(fields).drop(struct_col)
