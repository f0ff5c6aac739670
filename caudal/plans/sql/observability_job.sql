SELECT 'run_events' AS object_name, count(*) AS total FROM run_events
UNION ALL SELECT 'flow_progress', count(*) FROM flow_progress
UNION ALL SELECT 'quality_expectations', count(*) FROM quality_expectations
UNION ALL SELECT 'processed_records_by_layer', count(*) FROM processed_records_by_layer
UNION ALL SELECT 'rejected_records', count(*) FROM rejected_records
UNION ALL SELECT 'observability_summary', count(*) FROM observability_summary
UNION ALL SELECT 'rejection_rate_by_layer', count(*) FROM rejection_rate_by_layer
