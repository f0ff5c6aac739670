SELECT unnest(['masks', 'masks_and_filter']) AS policy_name, 'ingenieria' AS caller_group,
       * EXCLUDE (source_file, ingested_at, load_date)
FROM current_users
UNION ALL
SELECT 'masks', 'riesgo', * FROM users_masked
