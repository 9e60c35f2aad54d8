"""Analytical reports on Silver data. Each report takes DataFrames and returns a DataFrame."""
