SELECT merchant_id, ingested_at, status, risk_level
FROM validated_merchants
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY merchant_id, ingested_at ORDER BY source_file DESC, record_hash DESC) = 1
