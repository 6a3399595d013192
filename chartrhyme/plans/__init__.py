"""End-to-end jobs. Each takes a SparkSession and the input directory, and returns its result.

Jobs that write files or tables accept an optional `output_dir`, which must be empty. By default,
they write to a scratch directory that exists for the lifetime of the application. `sql/` contains
the equivalent queries in plain SQL.
"""
