"""Job definitions, grouped by domain.

Each module contains transforms, job builders for live sources, and reports. A report is a function
of ``(spark, data_dir)`` that runs a job over recorded data in a scratch workspace and returns its
output. Each package's ``duckdb_sql`` module has independent reference queries for those results.
"""
