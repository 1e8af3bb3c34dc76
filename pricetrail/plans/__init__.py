"""Ready-made jobs: each reads the tables it needs from a folder of Parquet
tables (``<folder>/<table>.parquet``) and returns the report as a DataFrame.
Jobs with side outputs (report files, tables) take the output location as an
argument as well."""
