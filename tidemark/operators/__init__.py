"""DataFrame operators that process all series of a long-format table at once."""
