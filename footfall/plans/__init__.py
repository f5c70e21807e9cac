"""Named queries over a data folder: each takes `(spark, data_dir)` and returns a DataFrame.

They connect the input tables of `footfall.sources.tables` to the operators and jobs. Queries that
write output use a scratch folder and return the data read back from it. Where a query has a plain
SQL equivalent, an adjacent `<NAME>_SQL` constant holds it for DuckDB, and tests compare the two.
"""
