SELECT user_id, full_name, document_id, email, phone, country, segment, registration_date,
       is_valid, rejection_reason, record_hash, source_file, ingested_at, load_date
FROM validated_records
WHERE source_name = 'users'
