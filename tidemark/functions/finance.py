"""Return and risk formulas."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import as_column, finite_or_null

TRADING_DAYS = 252
# Annualized volatility below this threshold is floating-point noise around a constant return.
MIN_VOLATILITY = 1e-9


def log_return(simple_return: Column | str) -> Column:
    """Compute ``ln(1 + simple_return)``; null for a total loss."""
    return F.log1p(simple_return)


def annualized_return(log_returns: Column | str, periods: int = TRADING_DAYS) -> Column:
    """Aggregate log returns by compounding their mean over a year; null on overflow."""
    return finite_or_null(F.expm1(periods * F.avg(log_returns)))


def annualized_volatility(
    simple_returns: Column | str, periods: int = TRADING_DAYS
) -> Column:
    """Aggregate returns into an annualized sample standard deviation; null for a single return."""
    return F.stddev_samp(simple_returns) * math.sqrt(periods)


def sharpe_ratio(
    annual_return: Column | str, risk_free_rate: Column | str, volatility: Column | str
) -> Column:
    """Compute excess return per unit of volatility; null if volatility is effectively zero."""
    volatility = finite_or_null(volatility)
    excess_return = as_column(annual_return) - as_column(risk_free_rate)
    return F.when(volatility >= MIN_VOLATILITY, excess_return / volatility)
