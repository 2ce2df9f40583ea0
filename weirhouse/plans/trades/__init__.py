"""Buy and sell aggregations over the trade feed, by time window and by broker."""
