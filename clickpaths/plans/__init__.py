"""Ready-made jobs over a folder of tables, and DuckDB statements of their results."""
