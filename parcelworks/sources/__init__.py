"""Readers and sinks: landed JSON, Parquet files and catalog tables."""
