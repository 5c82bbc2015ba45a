"""DataFrame operators: each takes input tables as DataFrames and returns DataFrames."""
