"""Reusable query patterns for iteration, joins and windows on large, skewed data."""
