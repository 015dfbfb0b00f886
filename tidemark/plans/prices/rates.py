"""Market rates shared by all funds and areas: crude oil, exchange, policy and treasury bill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import finite_or_null
from tidemark.operators.calendars import join_as_of
from tidemark.operators.dedupe import keep_latest
from tidemark.operators.panel import Panel

RATES = Panel(("rate_name",), "obs_date")


def clean_rates(market_rates: DataFrame, *names: str) -> DataFrame:
    """Keep the latest finite release per named rate and date, breaking ties by highest value."""
    rates = market_rates.filter(F.col("rate_name").isin(*names)).withColumn(
        "rate", finite_or_null("rate")
    )
    return keep_latest(rates, RATES.row_key, "rate", "released_at").drop("released_at")


def with_rate_in_force(
    df: DataFrame, date_col: str, market_rates: DataFrame, name: str
) -> DataFrame:
    """As-of join the latest rate on or before ``date_col`` as ``<name>`` and ``<name>_date``."""
    rates = clean_rates(market_rates, name).withColumnsRenamed(
        {"obs_date": f"{name}_date", "rate": name}
    )
    return join_as_of(df, date_col, rates, Panel(RATES.keys, f"{name}_date"))
