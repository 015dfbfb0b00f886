"""Simulate portfolio losses under jointly normal log returns, for any number of holdings.

With centred daily returns C of n days and standard normal z, ``C z / sqrt(n - 1)`` has exactly the
sample covariance, even if it is singular. No covariance matrix is needed: every block of holdings
is valued under the same draws of z, and the block values are summed.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.arrays import array_sum
from tidemark.operators.panel import distribute

_HOLDINGS_PER_BLOCK = 1024
_DRAWS_PER_BATCH = 2048


def _simulate_block_values(
    block: pa.Table, horizon: int, n_scenarios: int
) -> np.ndarray:
    """Simulate the block's value in each scenario, using antithetic variates."""
    seed = block["seed"][0].as_py()
    n_days = block["n_days"][0].as_py()
    returns = np.zeros((len(block), n_days))
    days, values = (block[name].combine_chunks() for name in ("days", "values"))
    indices = days.value_parent_indices().to_numpy(), days.flatten().to_numpy()
    returns[indices] = values.flatten().to_numpy(zero_copy_only=False)
    means = returns.mean(axis=1)
    loadings = (returns - means[:, None]).T * np.sqrt(horizon / (n_days - 1))
    drifted_weights = block["weight"].to_numpy() * np.exp(horizon * means)
    rng = np.random.default_rng(seed)
    growth = np.empty((_DRAWS_PER_BATCH, len(block)))
    batches = []
    for _ in range(0, n_scenarios, 2 * _DRAWS_PER_BATCH):
        np.matmul(rng.standard_normal((_DRAWS_PER_BATCH, n_days)), loadings, out=growth)
        batches.append(np.exp(growth, out=growth) @ drifted_weights)
        batches.append(np.divide(1, growth, out=growth) @ drifted_weights)
    return np.concatenate(batches)[:n_scenarios]


def simulated_tail_risk(
    holdings: DataFrame,
    portfolio_col: str,
    horizon: int,
    n_scenarios: int = 1 << 16,
    seed: int = 7,
) -> DataFrame:
    """Estimate each portfolio's 95% and 99% VaR and Expected Shortfall over ``horizon`` days.

    ``holdings`` has one row per holding: a ``holding_id``, its ``weight``, its portfolio's
    ``n_assets`` and ``n_days``, and its log returns ``values`` at the zero-based indices ``days``.
    Returns on all other days are zero.
    """

    def simulate_block(block: pa.Table) -> pa.Table:
        values = _simulate_block_values(
            block.sort_by("holding_id"), horizon, n_scenarios
        )
        return pa.table({portfolio_col: block[portfolio_col][:1], "values": [values]})

    block_cols = {
        "block": F.pmod("holding_id", F.ceil(F.col("n_assets") / _HOLDINGS_PER_BLOCK)),
        "seed": F.shiftrightunsigned(F.xxhash64(F.lit(seed), portfolio_col), 1),
    }
    blocks = distribute(holdings.withColumns(block_cols), portfolio_col, "block")
    schema = f"{holdings.select(portfolio_col).schema.toDDL()}, values array<double>"
    totals = vector_to_array(Summarizer.sum(array_to_vector(F.col("values"))))
    block_values = blocks.groupBy(portfolio_col, "block").applyInArrow(
        simulate_block, schema
    )
    sorted_values = block_values.groupBy(portfolio_col).agg(
        F.sort_array(totals).alias("values")
    )
    measures = []
    for level in (95, 99):
        n_tail = max(n_scenarios * (100 - level) // 100, 1)
        var = 1 - F.element_at("values", n_tail)
        shortfall = F.greatest(
            1 - array_sum(F.slice("values", 1, n_tail)) / n_tail, var
        )
        measures += [var.alias(f"var_{level}"), shortfall.alias(f"es_{level}")]
    return sorted_values.select(portfolio_col, *measures)
