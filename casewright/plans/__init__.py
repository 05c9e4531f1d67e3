"""Jobs, one module per business flow.

Each module offers operator functions over DataFrames and, for each job, a
runner `run_<job>(spark, tables_dir, ...)` that reads the input tables from
`tables_dir` and returns the result DataFrame.
"""
