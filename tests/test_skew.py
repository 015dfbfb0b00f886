"""Test that pre-shuffle aggregation and salting handle skewed keys without changing results."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_results_equal, collect_sorted_rows
from tidemark.operators.joins import salted_join, salted_lookup, with_group_min
from tidemark.plans.funds import nav, schemes
from tidemark.plans.inflation.series import interpolated_cpi
from tidemark.plans.prices.candles import candle_closes
from tidemark.sources.schemas import (
    BROKER_FUNDS,
    CANDLES,
    INFLATION,
    NAV_QUOTES,
    SCHEMES,
)
from tidemark.sources.tables import read_table

COPIES = 300_000


def with_skewed_key(df, timestamp_col):
    """Append ``COPIES`` duplicates of one row, each with an earlier timestamp."""
    earlier_ts = F.col(timestamp_col) - F.make_dt_interval(secs=F.col("n"))
    hot_key_row = df.orderBy(df.columns[::-1]).limit(1)
    duplicates = hot_key_row.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(COPIES)))
    ).repartition(4)
    return df.union(duplicates.withColumn(timestamp_col, earlier_ts).drop("n"))


@pytest.mark.parametrize(
    ("table", "stamp", "clean"),
    [
        (NAV_QUOTES, "fetched_at", nav.nav_returns),
        (CANDLES, "fetched_at", candle_closes),
        (INFLATION, "released_at", interpolated_cpi),
    ],
)
def test_hot_key_duplicates_do_not_change_results(
    spark, small_data_dir, table, stamp, clean
):
    df = read_table(spark, small_data_dir, table)
    assert_results_equal(clean(with_skewed_key(df, stamp)), clean(df))


def test_coverage_estimates_ignore_duplicates_and_row_order(spark, data_dir):
    quotes = read_table(spark, data_dir, NAV_QUOTES)
    baseline = nav.quote_coverage(quotes.repartition(1))
    with_duplicates = nav.quote_coverage(quotes.union(quotes).repartition(5))
    assert_results_equal(
        with_duplicates, baseline.withColumn("n_rows", 2 * F.col("n_rows"))
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS a"
    )
    right = spark.range(300).selectExpr(
        "id AS other", "if(id % 3 = 0, 0, nullif(id, 8)) AS b"
    )
    joined = salted_join(left, right, "a", "b", "id", rows_per_salt=16)
    assert_results_equal(joined, left.join(right, F.col("a") == F.col("b")))
    partition_sizes = [
        n
        for _, n in collect_sorted_rows(
            joined.groupBy(F.spark_partition_id().alias("task")).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_hot_symbol_on_both_sides_does_not_cause_join_explosion(spark):
    ids = spark.range(COPIES)
    scheme_list = ids.selectExpr("id AS scheme_code", "'-' AS isin_growth")
    funds = ids.selectExpr("'-' AS tradingsymbol", "string(id) AS amc")
    scheme_list, funds = (
        spark.createDataFrame([], table.schema).unionByName(
            df, allowMissingColumns=True
        )
        for table, df in ((SCHEMES, scheme_list), (BROKER_FUNDS, funds))
    )
    directory = schemes.build_directory(scheme_list, funds)
    assert collect_sorted_rows(directory.groupBy("amc", "n_listings").count()) == [
        ("0", COPIES, COPIES)
    ]
    assert collect_sorted_rows(schemes.master_stage_counts(scheme_list, funds))[-1][
        :3
    ] == (4, "master", COPIES**2)


def test_directory_distributes_hot_isin_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    scheme_list = spark.createDataFrame(
        [(code, None, "-", None) for code in range(999)], SCHEMES.schema
    )
    funds = spark.createDataFrame([("-", "House", *[None] * 5)], BROKER_FUNDS.schema)
    partition_ids = schemes.build_directory(scheme_list, funds).select(
        F.spark_partition_id().alias("task")
    )
    partition_sizes = [
        n for _, n in collect_sorted_rows(partition_ids.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 999 and max(partition_sizes) < 999 / 2


def test_salted_lookup_and_group_min_match_unsalted_results(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id % 500) AS key")
    lookup = spark.range(0, 900, 2).selectExpr("id AS key", "string(id) AS name")
    assert_results_equal(
        salted_lookup(df, lookup, ["key"], "id"), df.join(lookup, "key", "left")
    )
    min_ids = df.groupBy("key").agg(F.min("id").alias("least"))
    assert_results_equal(
        with_group_min(df, "key", "id", "least"), df.join(min_ids, "key")
    )
