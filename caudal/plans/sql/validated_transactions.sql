SELECT transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency, transaction_date,
       status, reference_id, is_reverse, is_valid, rejection_reason, record_hash, source_file, ingested_at, load_date
FROM validated_records
WHERE source_name = 'transactions'
