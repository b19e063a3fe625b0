"""Table builds and the queries composed from them.

Every public query function takes ``(spark, source_dir)`` (plus optional keyword
parameters) and returns a DataFrame; ``source_dir`` holds one Parquet file per raw
table.  The DataFrame-level builders they use take and return DataFrames, so the same
logic runs on staged tables, on streams and in tests.
"""
