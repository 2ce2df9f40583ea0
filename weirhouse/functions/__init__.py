"""SQL quoting helpers and column expressions that use only Spark's built-in functions."""
