"""Reusable DataFrame operators: quantiles, key checks, keyed loads, interval algebra, range joins."""
