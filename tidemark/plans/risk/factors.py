"""Factor exposures and principal component analysis of instrument returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.finance import TRADING_DAYS
from tidemark.models.regression import regress
from tidemark.operators.cross_section import leading_eigenvalues, return_vectors
from tidemark.plans.funds.performance import MIN_OBS_PER_YEAR
from tidemark.plans.prices.benchmarks import with_benchmark_columns
from tidemark.plans.prices.candles import CLOSES, load_returns
from tidemark.sources.schemas import WIDE_QUOTES
from tidemark.sources.tables import read_table
from tidemark.workspace import materialize

FACTORS = ("equity", "bank", "gold")


def factor_exposures(
    spark: SparkSession, data_dir: str, min_obs: int = 60
) -> DataFrame:
    """Estimate alpha, factor betas and residual volatility per instrument and year."""
    quotes = read_table(spark, data_dir, WIDE_QUOTES)
    returns = with_benchmark_columns(
        load_returns(spark, data_dir), "trade_date", quotes, FACTORS
    )
    group_cols = ["instrument_token", F.year("trade_date").alias("year")]
    fits = regress(returns, group_cols, "simple_return", FACTORS)
    return fits.filter(F.col("n_obs") >= min_obs).select(
        "instrument_token",
        "year",
        "n_obs",
        (TRADING_DAYS * F.col("intercept")).alias("alpha"),
        *[f"beta_{factor}" for factor in FACTORS],
        F.col("r_squared").alias("systematic_share"),
        F.sqrt(TRADING_DAYS * F.col("residual_variance")).alias("specific_volatility"),
    )


def principal_risk_factors(
    spark: SparkSession, data_dir: str, n_factors: int = 3
) -> DataFrame:
    """Compute the leading principal components of the instrument correlation matrix per year."""
    yearly_vectors = return_vectors(
        load_returns(spark, data_dir), CLOSES, "simple_return"
    )
    vectors = materialize(yearly_vectors.filter(F.col("n_obs") >= MIN_OBS_PER_YEAR))
    counts = vectors.groupBy("year").agg(F.count("*").alias("n_instruments"))
    eigenvalues = leading_eigenvalues(vectors, ["year"], "instrument_token", n_factors)
    return eigenvalues.join(counts, "year").select(
        "year",
        F.col("rank").alias("factor_rank"),
        "n_instruments",
        "eigenvalue",
        (F.col("eigenvalue") / F.col("n_instruments")).alias("variance_share"),
    )
