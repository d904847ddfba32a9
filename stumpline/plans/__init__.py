"""Report and load plans, each a function from DataFrames to a DataFrame."""
