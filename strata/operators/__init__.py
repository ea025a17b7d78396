"""Reusable DataFrame operators: history windows, surrogate keys, joins, checks, profiles."""
