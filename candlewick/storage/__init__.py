"""Parquet sinks that support in-place updates and tolerate interrupted jobs."""
