"""Output storage: Parquet directories with atomic, idempotent writes."""
