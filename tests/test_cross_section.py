"""Check that groups spanning multiple blocks give the same results as one dense computation."""

import re

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_close, to_sorted_pandas
from tidemark.models.clustering import with_clusters
from tidemark.models.minimum_variance import minimum_variance
from tidemark.workspace import materialize

N_DAYS = 120


def generate_fund_vectors(n, seed=0):
    """Generate unit-norm return vectors from a market factor, one of 20 style factors and noise."""
    rng = np.random.default_rng(seed)
    market = rng.normal(size=N_DAYS)
    styles = rng.normal(size=(20, N_DAYS))
    returns = rng.uniform(0, 2, (n, 1)) * market + styles[rng.integers(20, size=n)]
    returns += rng.uniform(0.3, 1, (n, 1)) * rng.normal(size=(n, N_DAYS))
    return returns / np.linalg.norm(returns, axis=1, keepdims=True)


def lengths(n):
    return np.random.default_rng(n).uniform(0.05, 0.4, n)


def make_vectors_df(spark, *groups):
    rows = [
        (group_id, i, norm, list(range(1, 3 * N_DAYS, 3)), vector.tolist())
        for group_id, matrix in enumerate(groups)
        for i, (norm, vector) in enumerate(zip(lengths(len(matrix)).tolist(), matrix))
    ]
    schema = "g int, id bigint, length double, days array<int>, values array<double>"
    return materialize(spark.createDataFrame(rows, schema))


def test_minimum_variance_is_optimal_across_multiple_blocks(spark):
    groups = (
        generate_fund_vectors(1500),
        np.repeat(generate_fund_vectors(2), 300, axis=0),
        generate_fund_vectors(7),
        generate_fund_vectors(1),
    )
    result_pdf = to_sorted_pandas(
        minimum_variance(make_vectors_df(spark, *groups), ["g"], "id", block_rows=500)
    )
    for matrix, (_, group_pdf) in zip(groups, result_pdf.groupby("g"), strict=True):
        returns = matrix * lengths(len(matrix))[:, None]
        weights = group_pdf.weight.to_numpy()
        marginal_risk = (
            returns @ (returns.T @ weights) + (returns**2).sum(1) * weights
        ) / 2
        variance = weights @ marginal_risk
        assert weights.min() >= 0 and marginal_risk.min() >= variance * (1 - 1e-7)
        assert_close([weights.sum(), *(group_pdf.portfolio_variance / variance)], 1)


@pytest.mark.parametrize("n_points", [1, 4, 6, 7])
def test_cluster_count_is_capped_by_distinct_points(spark, n_points):
    points_df = spark.range(30).selectExpr(
        "id", f"pow(4, id % {n_points}) AS x", "0.1D AS constant"
    )
    result_pdf = to_sorted_pandas(
        with_clusters(points_df, ["id"], ["x", "constant"], k=6)
    )
    assert result_pdf.cluster.nunique() == min(n_points, 6)
