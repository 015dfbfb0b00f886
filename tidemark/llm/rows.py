"""Helpers for row keys, sampling, and applying NumPy functions to rows in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Maximum rows converted to Python objects at once; the rest of a batch stays in Arrow buffers.
_SLICE_ROWS = 512


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def utf8_bytes(col_name: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty.

    Note that ``bytes`` methods only recognize ASCII whitespace and letters.
    """
    return text_or_empty(col_name).cast("binary")


def row_key() -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate ids."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def minimal_row_key(docs: DataFrame) -> Column:
    """Return :func:`row_key`, omitting the text hash if ids are unique. Triggers a count."""
    duplicate_ids = docs.groupBy("doc_id").count().where(F.col("count") > 1)
    return row_key() if duplicate_ids.count() else F.struct(F.col("doc_id"))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(name for n in count() if (name := f"_{prefix}{n}") not in existing)


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def sample_documents(docs: DataFrame, n: int) -> DataFrame:
    """Sample approximately ``n`` documents by hashing their ids."""
    return docs.where(uniform_draw(0, "doc_id") < n / max(docs.count(), 1))


def cells(column: pa.Array) -> Iterator:
    """Yield the values of an Arrow column. Lists become NumPy arrays, empty for a null list."""
    if pa.types.is_list(column.type):
        values = column.values.to_numpy(zero_copy_only=False)
        yield from (
            values[start:stop] for start, stop in pairwise(column.offsets.to_pylist())
        )
    else:
        for start in range(0, len(column), _SLICE_ROWS):
            yield from column.slice(start, _SLICE_ROWS).to_pylist()


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap the per-row ``func`` as an Arrow UDF with the SQL type ``return_type``.

    Return a tuple to produce a struct. Spark broadcasts the function along with any model it
    captures, including its classes.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(cells, columns))), arrow_type)

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for a filter on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def explode_rows(
    df: DataFrame, key: Column, func: Callable, inputs: Sequence[Column], schema: str
) -> DataFrame:
    """Explode each row into zero or more rows, each tagged with ``key``.

    ``func`` receives the row's ``inputs`` and returns one NumPy array per column of ``schema``.
    """
    input_df = df.select(
        key, *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    output_schema = StructType([input_df.schema[0], *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                keys, *columns = batch.slice(start, _SLICE_ROWS).columns
                results = list(map(func, *map(cells, columns)))
                row_idx = np.repeat(
                    np.arange(len(results)), [len(arrays[0]) for arrays in results]
                )
                arrays = [keys.take(row_idx), *map(np.concatenate, zip(*results))]
                yield pa.record_batch(arrays, names=arrow_schema.names).cast(
                    arrow_schema
                )

    return input_df.mapInArrow(explode_batches, output_schema)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply the generator ``func`` to each partition's rows, passed in order as tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(
            func(row for batch in batches for row in zip(*map(cells, batch.columns)))
        )
        while rows := list(islice(results, _SLICE_ROWS)):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
