"""Readers and writers of the bar tables and of the ticker-partitioned Parquet layers."""
