"""Data sources and sinks: source tables, partitioned datasets and the catalog."""
