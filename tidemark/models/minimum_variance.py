"""Long-only minimum-variance portfolios over any number of assets.

The covariance is shrunk halfway to its diagonal, which makes the optimum unique even with more
assets than days. The problem is solved through its dual, whose variable ``point`` has one entry per
day. With ``u`` an asset's normalized return vector and ``b`` the reciprocal of its original norm:

    minimize  |point|^2 + sum over assets of max(0, b - u . point)^2

An asset's weight is proportional to ``b * max(0, b - u . point)``. Each Newton step needs only the
cross-products of the active set (assets with positive weight), and a few steps suffice to converge.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.arrays import array_sum
from tidemark.operators.cross_section import (
    BLOCK_ROWS,
    WIDTH,
    as_matrix,
    condense,
    condense_groups,
    largest_group,
)
from tidemark.operators.panel import distribute
from tidemark.workspace import broadcast_if_small, materialize

_MAX_ITERATIONS = 200
# Maximum number of dual points (about 3 kB each) to broadcast.
_MAX_BROADCAST = 5000
_STATE_SCHEMA = "point array<double>, accepted array<double>, cost double, scale double, converged boolean"


class _SolverState(NamedTuple):
    """The next candidate point, the last accepted point and its cost, and the sum of weights."""

    point: np.ndarray = np.zeros(WIDTH - 1)
    accepted: np.ndarray = np.zeros(WIDTH - 1)
    cost: float = math.inf
    scale: float = 0.0
    converged: bool = False


def _newton_step(state: _SolverState, active_set: np.ndarray) -> _SolverState:
    """Take one Newton step, given rows ``[b, u]`` with the current active set's cross-products."""
    active_set = condense(active_set)
    b = active_set[:, 0]
    u = active_set[:, 1:]
    point = state.point
    cost = point @ point + np.sum((b - u @ point) ** 2)
    if cost > state.cost * (1 + 1e-12):
        return state._replace(point=(point + state.accepted) / 2)
    slack = np.linalg.solve(np.eye(len(u)) + u @ u.T, b)
    next_point = slack @ u
    converged = np.linalg.norm(next_point - point) <= 1e-10 * np.linalg.norm(b)
    return _SolverState(next_point, point, cost, b @ slack, converged)


def _slack() -> Column:
    products = F.zip_with(
        "days", "values", lambda day, value: value * F.col("point")[day - 1]
    )
    return 1 / F.col("length") - array_sum(products)


def _solve_single_block(
    vectors: DataFrame, group_cols: list[str], row_id: str
) -> DataFrame:
    """Compute each asset's ``slack`` and its group's ``scale`` for groups that fit in one block."""
    output_cols = [*group_cols, row_id, "length"]

    def solve(block: pd.DataFrame) -> pd.DataFrame:
        assets, state = as_matrix(block), _SolverState()
        assets[:, 0] = 1 / block["length"]
        for _ in range(_MAX_ITERATIONS):
            slack = assets[:, 0] - assets[:, 1:] @ state.point
            if state.converged:
                return block[output_cols].assign(slack=slack, scale=state.scale)
            state = _newton_step(state, assets[slack > 0])
        raise RuntimeError(
            f"No minimum-variance portfolio after {_MAX_ITERATIONS} steps"
        )

    schema = (
        f"{vectors.select(*output_cols).schema.toDDL()}, slack double, scale double"
    )
    return (
        distribute(vectors, *group_cols)
        .groupBy(*group_cols)
        .applyInPandas(solve, schema)
    )


def _solve_distributed(
    vectors: DataFrame, groups: DataFrame, row_id: str, n_blocks: int
) -> DataFrame:
    """Compute ``slack`` and ``scale`` for all multi-block ``groups``, one pass per Newton step."""
    group_cols = groups.columns
    schema = f"{groups.schema.toDDL()}, {_STATE_SCHEMA}"

    def with_slack(states: DataFrame) -> DataFrame:
        points = broadcast_if_small(
            states.select(*group_cols, "point", "scale"), _MAX_BROADCAST
        )
        return vectors.join(points, group_cols).withColumn("slack", _slack())

    def update_state(
        key: tuple, state_pdf: pd.DataFrame, active_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        state = _SolverState(*state_pdf.iloc[0][list(_SolverState._fields)])
        state = state if state.converged else _newton_step(state, as_matrix(active_pdf))
        return pd.DataFrame([(*key, *state)])

    initial_state = {
        name: F.lit(value) for name, value in _SolverState()._asdict().items()
    }
    states = materialize(groups.withColumns(initial_state))
    augmented_cols = {
        "days": F.array_prepend("days", 0),
        "values": F.array_prepend("values", 1 / F.col("length")),
    }
    for _ in range(_MAX_ITERATIONS):
        unconverged = states.where(~F.col("converged"))
        if unconverged.isEmpty():
            return with_slack(states).select(
                *group_cols, row_id, "length", "slack", "scale"
            )
        active_set = (
            with_slack(unconverged)
            .where(F.col("slack") > 0)
            .withColumns(augmented_cols)
        )
        condensed = condense_groups(active_set, group_cols, row_id, n_blocks).groupBy(
            *group_cols
        )
        states = materialize(
            states.groupBy(*group_cols)
            .cogroup(condensed)
            .applyInPandas(update_state, schema)
        )
    raise RuntimeError(f"No minimum-variance portfolio after {_MAX_ITERATIONS} steps")


def minimum_variance(
    vectors: DataFrame,
    group_cols: Sequence[str],
    row_id: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each asset's ``weight`` in its group's portfolio and the ``portfolio_variance``.

    ``vectors`` are materialized ``return_vectors``. The variance is a sum over days, not a mean.
    """
    group_cols = list(group_cols)
    n_blocks = math.ceil(largest_group(vectors, group_cols) / block_rows)
    if n_blocks <= 1:
        solution = _solve_single_block(vectors, group_cols, row_id)
    else:
        group_sizes = vectors.groupBy(*group_cols).count()
        large_groups = materialize(
            group_sizes.where(F.col("count") > block_rows).drop("count")
        )
        small_group_vectors = vectors.join(
            broadcast_if_small(large_groups), group_cols, "left_anti"
        )
        solution = _solve_single_block(
            small_group_vectors, group_cols, row_id
        ).unionByName(_solve_distributed(vectors, large_groups, row_id, n_blocks))
    weight = F.greatest("slack", F.lit(0.0)) / F.col("length") / F.col("scale")
    variance = 0.5 / F.col("scale")
    return solution.select(
        *group_cols,
        row_id,
        weight.alias("weight"),
        variance.alias("portfolio_variance"),
    )
