"""Readers and writers: Parquet tables, hourly JSON archives, the training export."""
