"""Run vectorised functions in Spark tasks over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcube.llm.arrays import list_lengths, iter_slices_by_size

Columns = Sequence[pa.Array | np.ndarray | list]

# Vectorised functions need tens of bytes of working memory per byte of input text.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias("text")
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the maximum Arrow batch size unless it is already set in the session config."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def _byte_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return list_lengths(values)
    return pc.binary_length(values).fill_null(0).to_numpy()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def rebatch_to_tables(
    batches: Iterable[pa.RecordBatch], rows_per_table: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``rows_per_table`` rows. The last table may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        remainder_start = len(table) - len(table) % rows_per_table
        yield from (
            table[start : start + rows_per_table]
            for start in range(0, remainder_start, rows_per_table)
        )
        pending = (
            table[remainder_start:].to_batches() if remainder_start < len(table) else []
        )
    if pending:
        yield pa.Table.from_batches(pending)


def add_columns(
    df: DataFrame,
    compute_fn: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, preserving all other columns.

    Batches are sliced to ``slice_bytes``, measured on the first input. For each slice,
    ``compute_fn`` receives one Arrow array per input and returns the new columns.
    """
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                compute_fn(*(array[row_slice] for array in arrays)), arrow_schema
            )
            for row_slice in iter_slices_by_size(_byte_lengths(arrays[0]), slice_bytes)
        ]
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its output.
    compute_udf = F.arrow_udf(apply_in_slices, spark_schema).asNondeterministic()
    temp_column = temp_column_name(df)
    output_columns = {name: F.col(temp_column)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_column, compute_udf(*inputs))
        .withColumns(output_columns)
        .drop(temp_column)
    )


def map_partitions(
    df: DataFrame,
    compute_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute_fn`` to each partition's batches. It yields column lists matching ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute_fn(batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    compute_fn: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``compute_fn`` over batches sliced by the size of the binary ``text`` column."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in iter_slices_by_size(
                _byte_lengths(batch["text"]), slice_bytes
            ):
                yield from compute_fn(batch[row_slice])

    return map_partitions(df, apply_in_slices, schema)
