"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan 1940), fits a factor for each value of
each dimension. A document's sampling rate is the product of its values' factors, which meets all
targets while minimizing the KL divergence from the original corpus.
"""

import logging
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemark.llm.rows import (
    make_row_udf,
    uniform_draw,
    unique_column_name,
    utf8_bytes,
    with_fields,
)
from tidemark.workspace import MAX_BROADCAST_ROWS, write_table

log = logging.getLogger(__name__)

# Target weights by column, as a mapping or a DataFrame with ``value`` and ``weight`` columns. The
# value None is the default bucket for nulls and all unlisted values.
Targets = Mapping[str, Mapping[str | None, float] | DataFrame]

DIMENSIONS = ("source", "lang", "topic")

# Larger contingency tables are raked in Spark, with the same result.
_CELLS_IN_MEMORY = 1_000_000
_OTHERS_KEY = ""
_KEYWORD_BYTES = 6


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` to a corpus that has neither token counts nor topic labels.

    Tokens are whitespace-separated words. Each text's most frequent long word (the first on a tie)
    is hashed into one of ``n_topics`` buckets. The topic is null if the text has no long word.
    """

    def compute_tokens_and_topic(text: bytes) -> tuple[int, str | None]:
        words = text.lower().split()
        counts = Counter([word for word in words if len(word) >= _KEYWORD_BYTES])
        keyword = max(counts, key=counts.get, default=None)
        return len(words), keyword and f"topic{xxh3_64_intdigest(keyword) % n_topics}"

    return with_fields(
        docs,
        make_row_udf(compute_tokens_and_topic, "n_tokens bigint, topic string")(
            utf8_bytes()
        ),
    )


def token_total() -> Column:
    """Sum ``n_tokens``, treating null and negative counts as zero."""
    return F.sum(F.greatest(F.col("n_tokens"), F.lit(0))).alias("n_tokens")


def tempered_targets(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    exponent: float = 0.7,
    max_boost: float = 1.25,
) -> dict[str, DataFrame]:
    """Build temperature-scaled targets by raising the corpus's token shares to ``exponent``.

    Every value with tokens gets its own target, including null, regardless of cardinality. Each
    target is capped at ``max_boost`` times the observed share.
    """
    values = F.array(*(F.col(dimension).cast("string") for dimension in dimensions))
    exploded_df = docs.select(F.posexplode(values).alias("axis", "value"), "n_tokens")
    token_counts_df = write_table(
        exploded_df.groupBy("axis", "value").agg(token_total()).filter("n_tokens > 0")
    )
    total_tokens = (
        token_counts_df.filter("axis = 0").agg(token_total()).first().n_tokens
    )
    observed_share = F.col("n_tokens") / (total_tokens or 1)
    tempered_share = observed_share**exponent
    max_share = observed_share * max_boost

    # Redistribute the excess from capped values to the rest until no new value reaches its cap.
    scales = [0.0] * len(dimensions)
    prev_n_capped = None
    while True:
        share = tempered_share * F.lit(scales)[F.col("axis")]
        is_capped = share >= max_share
        share_sums = F.sum(F.when(is_capped, max_share)), F.sum(
            F.when(~is_capped, tempered_share)
        )
        rows = (
            token_counts_df.groupBy("axis")
            .agg(F.count_if(is_capped), *share_sums)
            .collect()
        )
        if (n_capped := sum(row[1] for row in rows)) == prev_n_capped:
            break
        prev_n_capped = n_capped
        for axis, _, capped_sum, uncapped_sum in rows:
            if uncapped_sum:
                scales[axis] = max(scales[axis], (1 - (capped_sum or 0)) / uncapped_sum)
    weight = F.least(share, max_share).alias("weight")
    return {
        dimension: token_counts_df.filter(F.col("axis") == axis).select("value", weight)
        for axis, dimension in enumerate(dimensions)
    }


def _key(name: str) -> Column:
    """Build a non-null join key from the named column."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(name).cast("string")), F.lit(_OTHERS_KEY)
    )


def _build_weight_table(spark: SparkSession, targets: Targets) -> DataFrame:
    """Build an (``axis``, ``key``, ``weight``) table that has a default bucket on every axis."""
    schema = pa.schema({"value": pa.string(), "weight": pa.float64()})
    axis_dfs = []
    for axis, axis_weights in enumerate(targets.values()):
        if isinstance(axis_weights, Mapping):
            values = pa.array(list(axis_weights)).cast(pa.string())
            axis_weights = spark.createDataFrame(
                pa.table([values, list(axis_weights.values())], schema=schema)
            )
        axis_dfs.append(axis_weights.select(F.lit(axis), _key("value"), "weight"))
    defaults_df = spark.range(len(targets), numPartitions=1).select(
        "id", F.lit(_OTHERS_KEY), F.lit(0.0)
    )
    weights_df = (
        reduce(DataFrame.union, axis_dfs, defaults_df)
        .toDF("axis", "key", "weight")
        .fillna(0.0)
    )
    return write_table(
        weights_df.groupBy("axis", "key").agg(F.sum("weight").alias("weight"))
    )


def _get_axis_defaults(df: DataFrame) -> list[float]:
    """Return the default bucket's value for each axis of an (axis, key, value) table."""
    return [
        value for *_, value in sorted(df.filter(F.col("key") == _OTHERS_KEY).collect())
    ]


@dataclass(frozen=True)
class Mixture:
    """Fitted log factors and the largest remaining gap between a target and its expected share.

    For each dimension, ``log_factors`` holds a lookup table for the listed values and ``others``
    holds the default log factor.
    """

    log_factors: Mapping[str, DataFrame]
    others: Mapping[str, float]
    max_rate: float
    gap: float

    def with_rate(self, docs: DataFrame) -> DataFrame:
        """Add ``rate``, a row's expected number of copies (its sampling probability if <= 1)."""
        temp_cols, log_rate = [], F.lit(0.0)
        for dimension, factors_df in self.log_factors.items():
            key_col = unique_column_name(docs, "key")
            factor_col = unique_column_name(docs, "factor")
            docs = docs.join(
                factors_df.toDF(key_col, factor_col),
                _key(dimension) == F.col(key_col),
                "left",
            )
            log_rate += F.coalesce(factor_col, F.lit(self.others[dimension]))
            temp_cols += key_col, factor_col
        return docs.withColumn(
            "rate", F.least(F.exp(log_rate), F.lit(self.max_rate))
        ).drop(*temp_cols)


class _ArrayRaking:
    """Raking in NumPy. ``cells_df`` has ``n_tokens``, and ``key<d>`` and ``weight<d>`` per axis."""

    def __init__(
        self, cells_df: DataFrame, n_axes: int, token_budget: float, max_rate: float
    ):
        self.spark = cells_df.sparkSession
        self.max_rate = max_rate
        table = cells_df.toArrow().sort_by(
            [(f"key{d}", "ascending") for d in range(n_axes)]
        )
        self.tokens = table["n_tokens"].to_numpy()
        self.keys, self.axes, self.wanted = [], [], []
        for d in range(n_axes):
            encoded_keys = table[f"key{d}"].combine_chunks().dictionary_encode()
            key_indices = encoded_keys.indices.to_numpy()
            weights = np.zeros(len(encoded_keys.dictionary))
            weights[key_indices] = table[f"weight{d}"].to_numpy()
            self.keys.append(encoded_keys.dictionary)
            self.axes.append(key_indices)
            self.wanted.append(token_budget * weights / (weights.sum() or 1))
        self.logs = [np.where(marginal > 0, 0.0, -np.inf) for marginal in self.wanted]

    def _drawn(self, d: int) -> np.ndarray:
        log_rates = sum(
            log_factors[key_indices]
            for log_factors, key_indices in zip(self.logs, self.axes)
        )
        rates = np.exp(np.minimum(log_rates, math.log(self.max_rate)))
        return np.bincount(self.axes[d], self.tokens * rates, len(self.wanted[d]))

    def adjust(self, d: int) -> None:
        has_tokens = (marginal := self._drawn(d)) > 0
        self.logs[d][has_tokens] += np.log(self.wanted[d][has_tokens]) - np.log(
            marginal[has_tokens]
        )

    def gap(self, d: int) -> float:
        return float(np.abs(self._drawn(d) - self.wanted[d]).max(initial=0))

    def factors(self, d: int) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"key": self.keys[d], "factor": self.logs[d]})
        )


class _DataFrameRaking:
    """Distributed raking with aggregations and joins, without collecting cells to the driver."""

    def __init__(
        self, cells_df: DataFrame, n_axes: int, token_budget: float, max_rate: float
    ):
        self.cells = cells_df
        self.max_rate = max_rate
        self.axes = []
        for d in range(n_axes):
            weights_df = cells_df.select(f"key{d}", f"weight{d}").distinct()
            total_weight = weights_df.agg(F.sum(f"weight{d}")).first()[0]
            target_tokens = token_budget * F.col(f"weight{d}") / (total_weight or 1)
            initial_factor = (
                F.when(target_tokens > 0, 0.0).otherwise(-math.inf).alias(f"factor{d}")
            )
            self.axes.append(
                write_table(
                    weights_df.select(
                        f"key{d}", target_tokens.alias("wanted"), initial_factor
                    )
                )
            )

    def _drawn(self, d: int) -> DataFrame:
        cells_df, log_rate = self.cells, F.lit(0.0)
        for i, axis_df in enumerate(self.axes):
            cells_df = cells_df.join(axis_df.drop("wanted"), f"key{i}")
            log_rate = log_rate + F.col(f"factor{i}")
        expected_tokens = F.sum(
            F.col("n_tokens") * F.least(F.exp(log_rate), F.lit(self.max_rate))
        )
        return (
            cells_df.groupBy(f"key{d}")
            .agg(expected_tokens.alias("drawn"))
            .join(self.axes[d], f"key{d}")
        )

    def adjust(self, d: int) -> None:
        log_ratio = F.when(
            F.col("drawn") > 0, F.log("wanted") - F.log("drawn")
        ).otherwise(0.0)
        updated_df = self._drawn(d).withColumn(
            f"factor{d}", F.col(f"factor{d}") + log_ratio
        )
        self.axes[d] = write_table(updated_df.drop("drawn"))

    def gap(self, d: int) -> float:
        return (
            self._drawn(d)
            .agg(F.max(F.abs(F.col("drawn") - F.col("wanted"))))
            .first()[0]
        )

    def factors(self, d: int) -> DataFrame:
        return self.axes[d].drop("wanted").toDF("key", "factor")


def rake(
    docs: DataFrame,
    targets: Targets,
    token_share: float = 0.65,
    max_rate: float = 1.0,
    tolerance: float = 1e-9,
    max_sweeps: int = 2000,
) -> Mixture:
    """Fit rates that sample ``token_share`` of all ``n_tokens`` in the ``targets`` proportions.

    Spark aggregates token counts into a contingency table with one cell per combination of listed
    values. Small tables are raked in memory and large ones in Spark, so cardinality is not
    limited. Rates are capped at ``max_rate``; set it above 1 to upsample documents.

    Weights are normalized over the values that have tokens. Values with no weight or no tokens are
    not sampled. If the targets cannot all be met, the first dimension takes precedence, and the
    remaining gap is logged and returned.
    """
    if not targets:
        raise ValueError("Targets must name at least one dimension")
    weights_df = _build_weight_table(docs.sparkSession, targets)
    axes = range(len(targets))
    axis_stats = sorted(
        weights_df.groupBy("axis").agg(F.count("key"), F.min("weight")).collect()
    )
    _, n_values, min_weights = zip(*axis_stats)
    if min(min_weights) < 0:
        raise ValueError("Target weights must not be negative")

    def get_axis_lookup(df: DataFrame, d: int) -> DataFrame:
        axis_df = df.filter(F.col("axis") == d).drop("axis")
        return F.broadcast(axis_df) if n_values[d] <= MAX_BROADCAST_ROWS else axis_df

    keys = [_key(dimension).alias(f"key{d}") for d, dimension in enumerate(targets)]
    cells_df = docs.groupBy(*keys).agg(token_total()).filter("n_tokens > 0")
    for d, default_weight in enumerate(_get_axis_defaults(weights_df)):
        key_col, weight_col = f"key{d}", f"weight{d}"
        cells_df = cells_df.join(
            get_axis_lookup(weights_df, d).toDF(key_col, weight_col), key_col, "left"
        )
        key_or_default = F.when(F.isnull(weight_col), _OTHERS_KEY).otherwise(
            F.col(key_col)
        )
        cells_df = cells_df.withColumns(
            {
                key_col: key_or_default,
                weight_col: F.coalesce(weight_col, F.lit(default_weight)),
            }
        )
    cells_df = write_table(
        cells_df.groupBy(cells_df.drop("n_tokens").columns).agg(token_total())
    )
    n_cells, total_tokens = cells_df.agg(F.count("*"), token_total()).first()

    token_budget = token_share * (total_tokens or 0)
    raking_cls = _ArrayRaking if n_cells <= _CELLS_IN_MEMORY else _DataFrameRaking
    raking = raking_cls(cells_df, len(axes), token_budget, max_rate)
    for _ in range(max_sweeps):
        for d in reversed(axes):
            raking.adjust(d)
        if (gap := max(map(raking.gap, axes)) / (token_budget or 1)) <= tolerance:
            break
    else:
        log.warning("The targets cannot all be met: a token share is off by %.2g", gap)
    fitted_df = reduce(
        DataFrame.union, (raking.factors(d).withColumn("axis", F.lit(d)) for d in axes)
    )
    factor = F.coalesce("factor", F.lit(-math.inf)).alias("factor")
    factors_df = write_table(
        weights_df.join(fitted_df, ["axis", "key"], "left").select(
            "axis", "key", factor
        )
    )
    log_factors = {
        dimension: get_axis_lookup(factors_df, d) for d, dimension in enumerate(targets)
    }
    return Mixture(
        log_factors, dict(zip(targets, _get_axis_defaults(factors_df))), max_rate, gap
    )


def draw_copy_counts(docs: DataFrame, mixture: Mixture, seed: int = 1) -> DataFrame:
    """Add each document's sampling ``rate`` and ``copies``, the stochastically rounded rate.

    The random draw is a hash of ``seed`` and ``doc_id``, so it is deterministic across retries and
    repartitioning, and rows with the same id share a draw. Rows with a null id fall back to
    ``text``, or to ``n_tokens`` if that column is missing. A shuffle is needed only for dimensions
    with too many values to broadcast. Null and empty texts have no tokens but are sampled by their
    dimension values like any other row.
    Empty input returns no rows. Input columns are preserved unless an output has the same name.
    """
    fallback_key = F.col("text" if "text" in docs.columns else "n_tokens")
    draw = uniform_draw(seed, "doc_id", F.when(F.col("doc_id").isNull(), fallback_key))
    copies = F.floor(F.col("rate") + draw)
    return mixture.with_rate(docs).withColumn("copies", copies)


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 1) -> DataFrame:
    """Return one row per sampled document copy, with its ``rate`` and a 1-based ``copy`` index."""
    sampled_df = draw_copy_counts(docs, mixture, seed).filter(F.col("copies") > 0)
    return sampled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")
