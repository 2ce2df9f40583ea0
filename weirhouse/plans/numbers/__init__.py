"""Jobs that process numeric CSV files in a landing zone."""
