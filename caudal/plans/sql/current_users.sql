SELECT user_id, full_name, document_id, email, phone, country, segment, registration_date,
       source_file, ingested_at, load_date
FROM current_records
WHERE source_name = 'users'
