"""Customer billing: gold-layer totals, their history, and statements."""
