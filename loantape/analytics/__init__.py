"""Analytics on the cleaned panels. Each analysis takes DataFrames and returns a DataFrame."""
