"""Feed readers and Parquet table storage."""
