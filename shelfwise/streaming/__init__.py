"""Structured Streaming jobs over the raw event feed (Kafka, or a folder of Parquet files)."""
