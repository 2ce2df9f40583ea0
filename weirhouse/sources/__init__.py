"""Data sources: files, topics, catalog tables and recorded historical data."""
