"""I/O for the Parquet warehouse, CSV files, raw text deliveries and scratch storage."""
