"""A series as one row of arrays, for work that needs all of it at once.

Several statistics of a series then sit side by side in one projection, with no joins between
them. Iterative and matrix work runs in NumPy on many series per call, where ``applyInPandas``
would pay for a pandas frame per series.
"""

import functools
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidemark.operators.panel import Panel
from tidemark.workspace import configured, materialize

Kernel = Callable[..., Mapping[str, np.ndarray]]

# Series are handed to a kernel in stacks of about this many values, which bounds its memory.
_VALUES_PER_CALL = 16_384
_ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def pack_series(
    df: DataFrame, panel: Panel, columns: Sequence[str], *extra: Column
) -> DataFrame:
    """One row per series: its dates and ``columns`` as arrays in date order, plus aggregates."""
    fields = [panel.time, *columns]
    rows = F.sort_array(F.collect_list(F.struct(*fields))).alias("_rows")
    packed = panel.distribute(df).groupBy(*panel.keys).agg(rows, *extra)
    return packed.withColumns({name: F.col("_rows")[name] for name in fields}).drop(
        "_rows"
    )


def unpack_series(
    packed: DataFrame, keep: Sequence[str], /, **arrays: Column | str
) -> DataFrame:
    """Back to one row per position of the named ``arrays``, repeating the ``keep`` columns.

    A null array gives nulls on the rows of the others.
    """
    named = [F.coalesce(array, F.array()).alias(name) for name, array in arrays.items()]
    return packed.select(*keep, *named).select(*keep, F.inline(F.arrays_zip(*arrays)))


def filter_arrays(packed: DataFrame, flags: str, columns: Sequence[str]) -> DataFrame:
    """Cut the arrays in ``columns`` to the positions where the array ``flags`` is true."""
    flagged = F.col(flags)
    return packed.withColumns(
        {name: F.filter(name, lambda _, i: flagged[i]) for name in columns}
    )


def series_udf(
    returns: str, min_length: int = 1
) -> Callable[[Kernel], Callable[..., Column]]:
    """Make a column function of a NumPy kernel that handles a stack of series.

    The column function takes array columns, then keyword settings, each a constant or a column.
    The kernel gets one (series x time) matrix per array, for series of equal lengths and settings,
    and gives one value or one row per series for each field of the struct ``returns``.

    A series shorter than ``min_length``, or with a missing value, gives a null struct. A result
    that isn't finite becomes null. So no series can fail the job or affect another.
    """

    def decorate(kernel: Kernel) -> Callable[..., Column]:
        @functools.wraps(kernel)
        def column_function(*arrays: Column | str, **settings: object) -> Column:
            varying = [
                name for name, value in settings.items() if isinstance(value, Column)
            ]
            constants = {
                name: value for name, value in settings.items() if name not in varying
            }
            configured = functools.partial(kernel, **constants)
            result_type = StructType.fromDDL(returns)
            arrow_type = to_arrow_type(result_type)
            n_arrays = len(arrays)

            def apply(*columns: pa.Array) -> pa.Array:
                per_series = {
                    name: c.to_pylist() for name, c in zip(varying, columns[n_arrays:])
                }
                return _apply_kernel(
                    configured, columns[:n_arrays], per_series, arrow_type, min_length
                )

            apply.__name__ = kernel.__name__
            # Kernels are deterministic. The mark keeps the optimizer from copying a costly call
            # into every filter and field that uses its result.
            once = F.arrow_udf(apply, result_type).asNondeterministic()
            return once(*arrays, *[settings[name] for name in varying])

        return column_function

    return decorate


def materialize_in_batches(df: DataFrame, max_series: int = 1000) -> DataFrame:
    """Compute and keep ``df``, handing its series functions at most ``max_series`` at a time.

    Spark's usual batch of 10,000 rows suits single values, not rows that each hold whole series.
    """
    usual = int(df.sparkSession.conf.get(_ROWS_PER_BATCH))
    smaller = {} if 0 < usual <= max_series else {_ROWS_PER_BATCH: max_series}
    with configured(df.sparkSession, smaller):
        return materialize(df, release_shuffles=True)


def _group_kernel_calls(
    inputs: Sequence[Sequence[np.ndarray]],
    settings: Mapping[str, list],
    min_length: int,
) -> Iterator[tuple[dict, list[list[int]]]]:
    """The kernel calls for a batch: their settings and, per distinct series, the rows that hold it.

    Equal series, such as the history of a shared rate, are thus worked on once. They are told by
    their digests, so that no second copy of the batch is held.
    """
    alike = defaultdict(lambda: defaultdict(list))
    for row, series in enumerate(inputs):
        values = np.concatenate(series)
        lengths = tuple(map(len, series))
        chosen = tuple(column[row] for column in settings.values())
        is_complete = (
            min(lengths) > 0 and None not in chosen and np.isfinite(values).all()
        )
        if is_complete and lengths[0] >= min_length:
            alike[lengths, chosen][sha256(values).digest()].append(row)
    for (lengths, chosen), rows_by_values in alike.items():
        distinct = list(rows_by_values.values())
        per_call = max(1, _VALUES_PER_CALL // lengths[0])
        for start in range(0, len(distinct), per_call):
            yield dict(zip(settings, chosen)), distinct[start : start + per_call]


def _apply_kernel(
    kernel: Kernel,
    arrays: Sequence[pa.ListArray],
    settings: Mapping[str, list],
    result_type: pa.StructType,
    min_length: int,
) -> pa.StructArray:
    """Apply ``kernel`` to one Arrow batch."""
    inputs = list(zip(*map(_numpy_rows, arrays)))
    # Result 0 is the null that every row keeps unless the kernel takes it.
    parts = [pa.nulls(1, result_type)]
    result_of_row = np.zeros(len(inputs), int)
    numbers = count(1)
    for chosen, stack in _group_kernel_calls(inputs, settings, min_length):
        matrices = map(np.stack, zip(*[inputs[rows[0]] for rows in stack]))
        with np.errstate(all="ignore"):
            fields = kernel(*matrices, **chosen)
        children = [_to_arrow(fields[field.name], field.type) for field in result_type]
        parts.append(pa.StructArray.from_arrays(children, fields=list(result_type)))
        for rows in stack:
            result_of_row[rows] = next(numbers)
    return pa.concat_arrays(parts).take(result_of_row)


def _numpy_rows(lists: pa.ListArray) -> list[np.ndarray]:
    values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    return np.split(values, ends)[:-1]


def _to_arrow(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    missing = ~np.isfinite(values)
    if values.ndim == 1:
        return pa.array(values, mask=missing).cast(kind)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    items = pa.array(values.ravel(), mask=missing.ravel())
    return pa.ListArray.from_arrays(offsets, items, kind, mask=pa.array(missing.all(1)))
