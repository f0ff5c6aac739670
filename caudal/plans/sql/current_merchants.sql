SELECT merchant_id, merchant_name, category, country, affiliation_date, status, risk_level,
       source_file, ingested_at, load_date
FROM current_records
WHERE source_name = 'merchants'
