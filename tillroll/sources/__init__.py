"""Readers and writers: raw Parquet tables, CSV landing and Parquet sinks."""
