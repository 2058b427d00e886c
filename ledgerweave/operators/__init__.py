"""Exact analyses that take DataFrames or a ``TransferGraph`` and return a DataFrame."""
