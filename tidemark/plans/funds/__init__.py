"""Mutual funds: scheme lists, daily net asset values (NAV) and yearly performance."""
