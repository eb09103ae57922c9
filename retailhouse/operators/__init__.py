"""Pure DataFrame transformations: each takes DataFrames and returns one."""
