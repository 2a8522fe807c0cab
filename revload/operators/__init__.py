"""DataFrame operators: each takes DataFrames and keyword settings and
returns a lazy DataFrame, leaving the physical plan to Catalyst."""
