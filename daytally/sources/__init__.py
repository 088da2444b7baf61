"""Table I/O for Parquet folders, the store, databases and scratch space."""
