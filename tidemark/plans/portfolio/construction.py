"""Build and backtest one portfolio per fund category and year, selected on prior-year results."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.finance import MIN_VOLATILITY, TRADING_DAYS
from tidemark.operators.panel import Panel
from tidemark.plans.funds.nav import nav_returns
from tidemark.plans.funds.performance import MIN_OBS_PER_YEAR
from tidemark.plans.funds.schemes import fund_directory, with_category
from tidemark.plans.portfolio.measures import against_benchmarks, sharpe_ratios
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import NAV_QUOTES, WIDE_QUOTES
from tidemark.sources.tables import read_table
from tidemark.workspace import broadcast_if_small, materialize

N_HOLDINGS = 5
PORTFOLIO_KEYS = ("scheme_type", "holding_year")


def select_holdings(
    ratios: DataFrame, directory: DataFrame, n_holdings: int = N_HOLDINGS
) -> DataFrame:
    """Select each category's top schemes by full-year Sharpe ratio to hold the following year.

    Holdings are weighted by inverse volatility. Spark applies the top-N limit in each task before
    the shuffle, so a large category is never fully sorted in a single partition.
    """
    if n_holdings < 1:
        raise ValueError(f"A portfolio needs at least one holding, not {n_holdings}")
    eligible = ratios.filter(
        (F.col("n_obs") >= MIN_OBS_PER_YEAR) & F.col("sharpe").isNotNull()
    )
    candidates = with_category(eligible, directory).withColumn(
        "holding_year", F.col("year") + 1
    )
    portfolio_window = Window.partitionBy(*PORTFOLIO_KEYS)
    rank = F.row_number().over(
        portfolio_window.orderBy(F.round("sharpe", 6).desc(), "scheme_code")
    )
    holdings = candidates.withColumn("pick_rank", rank).filter(
        F.col("pick_rank") <= n_holdings
    )
    inverse_volatility = 1 / F.col("annualized_volatility")
    return holdings.select(
        *PORTFOLIO_KEYS,
        "scheme_code",
        "pick_rank",
        F.col("sharpe").alias("prior_sharpe"),
        F.col("annualized_volatility").alias("prior_volatility"),
        (inverse_volatility / F.sum(inverse_volatility).over(portfolio_window)).alias(
            "weight"
        ),
    )


def _holding_returns(
    holdings: DataFrame, quotes: DataFrame, years_before: int = 0
) -> DataFrame:
    """Join materialized ``holdings`` to their daily returns in ``holding_year - years_before``.

    Quotes are filtered to the held schemes before being parsed or shuffled.
    """
    holdings = broadcast_if_small(holdings)
    returns = nav_returns(
        quotes.join(holdings.select("scheme_code"), "scheme_code", "left_semi")
    )
    returns_with_year = returns.withColumn(
        "holding_year", F.year("nav_date") + years_before
    )
    return returns_with_year.join(holdings, ["scheme_code", "holding_year"])


def backtest_holdings(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the daily return and cumulative growth of each category's portfolios.

    A holding with no return on a date contributes zero.
    """
    panel = Panel(("scheme_type",), "nav_date")
    daily = (
        _holding_returns(holdings, quotes)
        .repartition(*panel.keys)
        .groupBy(*panel.row_key)
        .agg(
            F.count("*").cast("int").alias("n_reporting"),
            F.sum(F.col("weight") * F.col("simple_return")).alias("portfolio_return"),
        )
    )
    return daily.withColumn(
        "growth", F.product(1 + F.col("portfolio_return")).over(panel.so_far)
    )


def holding_turnover(holdings: DataFrame) -> DataFrame:
    """Compute year-over-year holding changes and turnover where both years have a portfolio."""
    is_prior_year = F.col("age") == 1
    old, new = F.col("old"), F.col("new")
    weights = (
        holdings.withColumn("age", F.explode(F.lit([0, 1])))
        .withColumn("holding_year", F.col("holding_year") + F.col("age"))
        .groupBy(*PORTFOLIO_KEYS, "scheme_code")
        .agg(
            F.sum(F.when(is_prior_year, F.col("weight"))).alias("old"),
            F.sum(F.when(~is_prior_year, F.col("weight"))).alias("new"),
        )
    )
    changes = weights.groupBy(*PORTFOLIO_KEYS).agg(
        F.count(old + new).cast("int").alias("n_kept"),
        F.count_if(old.isNull()).cast("int").alias("n_added"),
        F.count_if(new.isNull()).cast("int").alias("n_dropped"),
        F.least(F.sum(F.coalesce(F.abs(new - old), new, old)) / 2, F.lit(1.0)).alias(
            "turnover"
        ),
    )
    return changes.filter(F.col("n_kept") + F.least("n_added", "n_dropped") > 0)


def risk_contributions(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each holding's share of portfolio variance.

    Uses the prior-year dates on which every holding in the portfolio has a return.
    """
    holding_keys = [*PORTFOLIO_KEYS, "scheme_code"]
    holdings_with_size = materialize(
        holdings.withColumn(
            "size", F.count("*").over(Window.partitionBy(*PORTFOLIO_KEYS))
        )
    )
    day_window = Window.partitionBy(*PORTFOLIO_KEYS, "nav_date")
    daily_returns = (
        _holding_returns(holdings_with_size, quotes, years_before=1)
        .repartition(*PORTFOLIO_KEYS)
        .withColumns(
            {
                "n_reporting": F.count("*").over(day_window),
                "combined": F.sum(F.col("weight") * F.col("simple_return")).over(
                    day_window
                ),
            }
        )
    )
    moments = (
        daily_returns.filter(F.col("n_reporting") == F.col("size"))
        .groupBy(*holding_keys)
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.covar_samp("simple_return", "combined").alias("covariance"),
            F.var_samp("combined").alias("variance"),
        )
    )
    volatility = F.sqrt("variance") * math.sqrt(TRADING_DAYS)
    risk_share = F.col("weight") * F.col("covariance") / F.col("variance")
    return holdings_with_size.join(moments, holding_keys, "left").select(
        *holding_keys,
        "weight",
        F.coalesce("n_days", F.lit(0)).alias("n_days"),
        volatility.alias("portfolio_volatility"),
        F.when(volatility >= MIN_VOLATILITY, risk_share).alias("risk_share"),
    )


def portfolio_selection(
    spark: SparkSession, data_dir: str, n_holdings: int = N_HOLDINGS
) -> DataFrame:
    """Return the portfolio holdings and weights for each category and year."""
    ratios = sharpe_ratios(spark, data_dir)
    directory = fund_directory(spark, data_dir)
    return select_holdings(ratios, directory, n_holdings)


def portfolio_daily_returns(
    spark: SparkSession, data_dir: str, n_holdings: int = N_HOLDINGS
) -> DataFrame:
    """Compute the daily returns of each category's portfolio at constant weights."""
    holdings = materialize(portfolio_selection(spark, data_dir, n_holdings))
    return backtest_holdings(holdings, read_table(spark, data_dir, NAV_QUOTES))


def portfolio_turnover(
    spark: SparkSession, data_dir: str, n_holdings: int = N_HOLDINGS
) -> DataFrame:
    """Compute the year-over-year turnover of each category's portfolio."""
    return holding_turnover(portfolio_selection(spark, data_dir, n_holdings))


def portfolio_risk_contributions(
    spark: SparkSession, data_dir: str, n_holdings: int = N_HOLDINGS
) -> DataFrame:
    """Compute each portfolio's expected volatility and the risk contribution of each holding."""
    holdings = portfolio_selection(spark, data_dir, n_holdings)
    return risk_contributions(holdings, read_table(spark, data_dir, NAV_QUOTES))


def portfolio_vs_benchmarks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_holdings: int = N_HOLDINGS,
) -> DataFrame:
    """Select, backtest and compare the portfolios with both indices, saving all three results."""
    outputs = Outputs(spark, output_dir)
    holdings = outputs.save_parquet(
        portfolio_selection(spark, data_dir, n_holdings), "holdings"
    )
    daily_returns = backtest_holdings(holdings, read_table(spark, data_dir, NAV_QUOTES))
    comparison = against_benchmarks(
        outputs.save_parquet(daily_returns, "portfolio_returns"),
        "scheme_type",
        "portfolio_return",
        read_table(spark, data_dir, WIDE_QUOTES),
        (F.product(1 + F.col("portfolio_return")) - 1).alias("portfolio_total"),
        (F.product(1 + F.col("benchmark_return")) - 1).alias("benchmark_total"),
    )
    return outputs.save_csv(comparison, "benchmark_comparison")
