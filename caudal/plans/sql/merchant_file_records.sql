SELECT record ->> 'merchant_id' AS merchant_id, record ->> 'merchant_name' AS merchant_name,
       record ->> 'category' AS category, record ->> 'country' AS country,
       record ->> 'affiliation_date' AS affiliation_date, record ->> 'status' AS status,
       record ->> 'risk_level' AS risk_level, is_rescued, source_file, ingested_at, load_date
FROM json_records
