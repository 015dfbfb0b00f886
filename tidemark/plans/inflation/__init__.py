"""Inflation: monthly series, diagnostics, economic drivers and forecast comparison."""
