"""Market risk: tail risk, drawdowns, regimes, factors and volatility forecasts."""
