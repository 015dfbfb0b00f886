"""Fund portfolios: risk-adjusted performance, selection, backtests and diversification."""
