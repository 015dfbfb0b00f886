"""Statistical models and tests, fitted to all series of a panel at once."""
