"""Jobs: one function per query taking (spark, input folder), with DuckDB statements of their results."""
