"""Sensor feed jobs: sliding-window summaries, late data handling and per-sensor analysis."""
