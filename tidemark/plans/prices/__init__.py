"""Market prices: instruments, daily closes and their returns, and shared market rates."""
