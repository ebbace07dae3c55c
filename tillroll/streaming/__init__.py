"""Structured Streaming jobs: continuous standardization and running totals."""
