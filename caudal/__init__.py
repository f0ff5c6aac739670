"""Caudal: a payments lakehouse on open-source Spark and plain Parquet."""

__version__ = "0.1.0"
