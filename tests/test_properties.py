"""Property-based tests for NAV returns and CPI interpolation and imputation."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_close,
    to_sorted_pandas,
    arrival_time,
    month,
    collect_sorted_rows,
)
from tidemark.plans.funds.nav import nav_returns
from tidemark.plans.inflation.series import imputed_cpi, interpolated_cpi
from tidemark.sources.schemas import INFLATION, NAV_QUOTES

fast_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)

quotes_strategy = st.lists(
    st.tuples(
        st.integers(1, 2), st.integers(1, 6), st.integers(0, 3), st.integers(0, 500)
    ),
    min_size=5,
    max_size=40,
)
monthly_values_strategy = st.dictionaries(
    st.integers(0, 60), st.floats(-20, 20), min_size=2, max_size=50
)


def make_release_rows(series_id, cpi_by_month):
    return [
        (series_id, f"{month(i):%m/%d/%Y}", value, arrival_time(0))
        for i, value in cpi_by_month.items()
    ]


@fast_settings
@given(quotes_strategy, st.integers(1, 5))
def test_log_returns_are_additive_for_any_partitioning(spark, quotes, n_partitions):
    rows = [
        (code, f"{d}-1-2020", str(nav), arrival_time(offset))
        for code, d, offset, nav in quotes
    ]
    result = to_sorted_pandas(
        nav_returns(
            spark.createDataFrame(rows * 2, NAV_QUOTES.schema).repartition(n_partitions)
        )
    )
    for code in (1, 2):
        latest_navs = list(
            {d: nav for c, d, _, nav in sorted(quotes) if c == code and nav}.values()
        )
        scheme_returns = result[result.scheme_code == code]
        assert list(scheme_returns.nav) == latest_navs[1:]
        if latest_navs:
            assert scheme_returns.log_return.sum() == pytest.approx(
                math.log(latest_navs[-1] / latest_navs[0])
            )


@fast_settings
@given(monthly_values_strategy)
def test_interpolation_is_linear_in_days(spark, cpi_by_month):
    result = to_sorted_pandas(
        interpolated_cpi(
            spark.createDataFrame(make_release_rows(1, cpi_by_month), INFLATION.schema)
        )
    )
    observed_months = sorted(cpi_by_month)
    days = [
        month(i).toordinal() for i in range(observed_months[0], observed_months[-1] + 1)
    ]
    expected = np.interp(
        days,
        [month(i).toordinal() for i in observed_months],
        [cpi_by_month[i] for i in observed_months],
    )
    assert_close(result.cpi, expected)


@fast_settings
@given(monthly_values_strategy)
def test_imputation_preserves_observations_and_ignores_other_series(
    spark, cpi_by_month
):
    def impute(rows):
        imputed = imputed_cpi(
            interpolated_cpi(spark.createDataFrame(rows, INFLATION.schema))
        )
        return collect_sorted_rows(
            imputed.where("series_id = 1"), "month_start", "cpi", "filled_by"
        )

    other_series_rows = [
        row
        for k in range(2, 20)
        for row in make_release_rows(k, {i: i % k * 1.0 for i in cpi_by_month})
    ]
    baseline = impute(make_release_rows(1, cpi_by_month))
    assert baseline == impute(make_release_rows(1, cpi_by_month) + other_series_rows)
    assert {(month(i), value, "observed") for i, value in cpi_by_month.items()} <= set(
        baseline
    )
    assert all(math.isfinite(cpi) for _, cpi, _ in baseline)
