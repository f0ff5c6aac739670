SELECT * EXCLUDE (source_file, ingested_at, load_date) FROM current_users ORDER BY user_id LIMIT 20
