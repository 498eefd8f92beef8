"""Data sources and sinks: raw directories, published tables, the catalog and scratch storage."""
