"""Statistics across all stations, computed by merging small partial aggregates."""
