SELECT transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency, transaction_date,
       status, reference_id, is_reverse, source_file, ingested_at, load_date
FROM current_records
WHERE source_name = 'transactions'
