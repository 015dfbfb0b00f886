"""Reading the raw tables, saving results, and fetching from remote services."""
