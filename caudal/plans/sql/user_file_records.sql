SELECT record['user_id'] AS user_id, record['full_name'] AS full_name, record['document_id'] AS document_id,
       record['email'] AS email, record['phone'] AS phone, record['country'] AS country,
       record['segment'] AS segment, record['registration_date'] AS registration_date, is_rescued, source_file,
       ingested_at, load_date
FROM delimited_records
WHERE source_name = 'users'
