SELECT source_name, if(source_name = 'transactions', transaction_date::VARCHAR, country) AS folder_value,
       count(*) AS row_count, min(record_key) AS min_key, max(record_key) AS max_key
FROM current_records
GROUP BY ALL
