"""Readers with declared schemas and the Parquet and CSV sinks."""
