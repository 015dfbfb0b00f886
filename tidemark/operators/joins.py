"""Salted joins and group aggregates for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.panel import distribute
from tidemark.workspace import shuffle_partitions

# Salt only the most frequent keys to bound the broadcast size. Any other key accounts for less
# than 1 / _MAX_HOT_KEYS of the rows and is joined unsalted.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 4096


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    id_col: str,
    rows_per_salt: int = 128,
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys to spread their output across tasks.

    Adaptive query execution detects skew by input size, so it misses small keys with high fan-out.
    A hot key's left rows are salted by ``id_col``, and its right rows are replicated to every salt.
    """
    n_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(_MAX_SALTS)).cast(
        "int"
    )
    key_counts = left.groupBy(left_key).count().filter(F.col("count") > rows_per_salt)
    top_keys = key_counts.orderBy(F.desc("count"), left_key).limit(_MAX_HOT_KEYS)
    hot_keys = F.broadcast(
        top_keys.select(F.col(left_key).alias("_hot"), n_salts.alias("_salts"))
    )

    def with_salt(df: DataFrame, key: str, salt: Column) -> DataFrame:
        flagged_df = df.join(hot_keys, F.col(key) == F.col("_hot"), "left")
        return flagged_df.select(
            *df.columns, F.col(key).alias("_key"), salt.alias("_salt")
        )

    salt_count = F.coalesce("_salts", F.lit(1))
    salted_df = with_salt(left, left_key, F.pmod(F.hash(id_col), salt_count))
    replicated_df = with_salt(
        right, right_key, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    joined_df = distribute(salted_df, "_key", "_salt").join(
        replicated_df.hint("merge"), ["_key", "_salt"]
    )
    return joined_df.drop("_key", "_salt")


def salt_by(df: DataFrame, *columns: str) -> Column:
    """Return a salt: the hash of ``columns`` modulo the number of shuffle partitions."""
    return F.pmod(
        F.xxhash64(*columns), F.lit(shuffle_partitions(df.sparkSession))
    ).cast("int")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    id_col: str,
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with one row per key.

    Rows are salted by ``id_col``, and each lookup row is replicated only to the salts that occur
    for its key. ``df`` is scanned twice.
    """
    salted_df = df.withColumn("_salt", salt_by(df, id_col))
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def with_group_min(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of ``value_col`` per non-null ``key``, salting to avoid partition skew."""
    salted_df = df.withColumn("_salt", salt_by(df, value_col))
    partial_mins = salted_df.groupBy(key, "_salt").agg(
        F.min(value_col).alias(output_col)
    )
    group_mins = partial_mins.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted_df.join(group_mins, [key, "_salt"]).drop("_salt")
