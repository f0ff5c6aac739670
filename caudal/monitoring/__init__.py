"""Pipeline event log, monitoring views and dashboard datasets."""
