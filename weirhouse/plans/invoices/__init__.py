"""Pipelines that publish invoice files to a topic and ingest it into bronze and cleaned tables."""
