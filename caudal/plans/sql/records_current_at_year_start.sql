SELECT *
FROM validated_records
WHERE is_valid AND load_date < DATE '2025-01-01'
QUALIFY row_number() OVER (
    PARTITION BY source_name, record_key ORDER BY ingested_at DESC, source_file DESC, record_hash DESC
) = 1
