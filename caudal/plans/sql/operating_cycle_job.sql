SELECT 'bronze.transactions' AS object_name, count(*) AS total FROM raw_transactions
UNION ALL SELECT 'silver.transactions', count(*) FROM current_transactions
UNION ALL SELECT 'gold.transactions_enriched', count(*) FROM transactions_enriched
UNION ALL SELECT 'gold.fact_transactions', count(*) FROM fact_transactions
UNION ALL SELECT 'gold.dim_merchant', count(*) FROM dim_merchant
UNION ALL SELECT 'gold.dim_user', count(*) FROM dim_user
UNION ALL SELECT 'gold.dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'gold.dim_date', count(*) FROM dim_date
UNION ALL SELECT 'observability.v_processed_records_by_layer', count(*) FROM processed_records_by_layer
UNION ALL SELECT 'observability.v_rejected_records', count(*) FROM rejected_records
UNION ALL SELECT 'observability.v_rejection_rate_by_layer', count(*) FROM rejection_rate_by_layer
