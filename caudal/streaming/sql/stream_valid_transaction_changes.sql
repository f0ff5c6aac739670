SELECT transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency, transaction_date,
       status, reference_id, is_reverse, 'UPSERT' AS cdc_operation, ingested_at AS sequence_ts, record_hash,
       source_file, ingested_at, load_date
FROM validated_transactions
WHERE is_valid
