"""Helpers for materializing operator stages to shared storage and processing Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from wayledger.session import settle_as_table

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLICE_BYTES = 2**22


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def unchecked_arithmetic(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable ANSI mode while defining arithmetic that cannot overflow.

    The overflow check costs more than the arithmetic itself. An expression keeps the mode that was
    active when it was added to a DataFrame, so no action needs to run inside this context.
    """
    return _override_conf(spark, "spark.sql.ansi.enabled", "false")


def materialize_stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in shared storage and clean up its upstream shuffle files.

    Later stages read the table, so losing an executor never triggers recomputation of earlier
    stages, and only one stage's shuffle files are on disk at a time.
    """
    with _override_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return settle_as_table(df)


def _slice_batch(data: pa.Array | pa.RecordBatch) -> Iterator:
    rows_per_slice = max(1, len(data) * _SLICE_BYTES // max(data.nbytes, _SLICE_BYTES))
    return (
        data.slice(start, rows_per_slice)
        for start in range(0, len(data), rows_per_slice)
    )


def make_batch_udf(
    func: Callable[[list], Sequence], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from ``func``, which maps a few megabytes of values to one result each."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(values: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk.to_pylist()), arrow_type)
            for chunk in _slice_batch(values)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_batch, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` in batches of a few megabytes.

    ``func`` yields any number of output batches, each the columns of ``schema`` as lists or arrays.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(
            chunk for batch in batches for chunk in _slice_batch(batch)
        ):
            if arrays := [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]:
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples."""
    return zip(*(column.to_pylist() for column in batch.columns))
