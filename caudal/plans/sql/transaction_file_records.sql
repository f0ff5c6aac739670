SELECT record['transaction_id'] AS transaction_id, record['user_id'] AS user_id,
       record['merchant_id'] AS merchant_id, record['channel'] AS channel,
       record['transaction_type'] AS transaction_type, record['amount'] AS amount, record['currency'] AS currency,
       record['transaction_date'] AS transaction_date, record['status'] AS status,
       record['reference_id'] AS reference_id, is_rescued, source_file, ingested_at, load_date
FROM delimited_records
WHERE source_name = 'transactions'
