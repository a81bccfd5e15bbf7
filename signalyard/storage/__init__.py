"""Table definitions and the Parquet storage layer."""
