SELECT merchant_id, merchant_name, category, country, affiliation_date, status, risk_level,
       is_valid, rejection_reason, record_hash, source_file, ingested_at, load_date
FROM validated_records
WHERE source_name = 'merchants'
