SELECT DISTINCT sha256(raw_record) AS record_hash,
       transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency, transaction_date,
       status, reference_id
FROM delivered_records
WHERE source_name = 'transactions'
