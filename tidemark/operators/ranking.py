"""Ranking and running aggregates that scale to groups of any size.

A plain window would sort an entire group in one task. Instead, rows are range-partitioned, each
partition is scanned independently, and a small table of partition totals combines the results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import materialize


def _running(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    agg_func: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the running aggregate of ``value`` as ``_running`` and the group total as ``_total``.

    ``order_by`` must be unique within a group, which also lets tied values span partitions.
    """
    # Range bounds are sampled, so materialize to give both plan branches the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"_group": F.struct(F.lit(0), *group_by), "_slice": F.spark_partition_id()}
        )
    )
    partition_totals = partitioned_df.groupBy("_group", "_slice").agg(
        agg_func(value).alias("_part")
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_totals = partition_totals.select(
        "_group",
        "_slice",
        agg_func(F.col("_part")).over(preceding_window).alias("_before"),
        agg_func(F.col("_part")).over(group_window).alias("_total"),
    )
    partition_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    local_agg = agg_func(value).over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn("_local", local_agg)
        .join(prefix_totals, ["_group", "_slice"])
        .withColumn(
            "_running", F.coalesce(combine(F.col("_before"), F.col("_local")), "_local")
        )
        .select(*df.columns, "_running", "_total")
    )


def _with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return _running(
        df, group_by, order_by, F.lit(1), F.sum, lambda offset, n: offset + n
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str = "serial_no"
) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by ``order_by``, which must be unique."""
    return _with_row_number(df, [], order_by).select(
        *df.columns, (F.col("_running") - 1).alias(output_col)
    )


def exact_medians(
    df: DataFrame, group_by: Sequence[str], id_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's exact median per group, ignoring nulls and keeping column names.

    ``id_col`` must be unique within a group. For even counts, the two middle values are averaged.
    """
    long_df = df.unpivot([*group_by, id_col], list(columns), "_column", "_value")
    ranked_df = _with_row_number(
        long_df.filter("_value is not null"), [*group_by, "_column"], ["_value", id_col]
    )
    middle_rows = ranked_df.filter(
        F.abs(2 * F.col("_running") - F.col("_total") - 1) <= 1
    )
    return middle_rows.groupBy(*group_by).agg(
        *[
            F.avg(F.when(F.col("_column") == name, F.col("_value"))).alias(name)
            for name in columns
        ]
    )


def pareto_front(
    df: DataFrame, group_by: Sequence[str], id_col: str, gain: Column, cost: Column
) -> DataFrame:
    """Return the non-dominated rows of each group, maximizing ``gain`` and minimizing ``cost``.

    Tied rows do not dominate each other. Sorted by ascending cost, a row is non-dominated if and
    only if its (gain, -cost) is the running maximum, so no self-join is needed.
    """
    scored_df = df.withColumns({"_gain": gain, "_cost": cost})
    score = F.struct("_gain", (-F.col("_cost")).alias("_saving"))
    running_df = _running(
        scored_df,
        group_by,
        ["_cost", F.desc("_gain"), id_col],
        score,
        F.max,
        F.greatest,
    )
    return running_df.filter(score >= F.col("_running")).select(*df.columns)
