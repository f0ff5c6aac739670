WITH people AS (
    SELECT unnest(['bronze.users', 'bronze.users_changes']) AS table_name, full_name, document_id, email, phone
    FROM raw_users
    UNION ALL
    SELECT if(is_valid, 'bronze.users_valid_changes', 'bronze.users_invalid_changes'),
           full_name, document_id, email, phone
    FROM validated_records
    WHERE source_name = 'users'
    UNION ALL SELECT 'silver.users', full_name, document_id, email, phone FROM current_users
    UNION ALL SELECT 'gold.transactions_enriched', full_name, document_id, email, phone FROM transactions_enriched
    UNION ALL SELECT 'gold.dim_user', full_name, document_id, email, phone FROM dim_user
), masked_gold AS (
    SELECT 'gold.transactions_enriched', full_name, document_id, email, phone FROM enriched_masked
    UNION ALL
    SELECT 'gold.dim_user', u.full_name, u.document_id, u.email, u.phone
    FROM dim_user LEFT JOIN users_masked u USING (user_id)
), seen AS (
    SELECT caller_group, table_name, unnest(['full_name', 'document_id', 'email', 'phone']) AS column_name,
           unnest([full_name, document_id, email, phone]) AS value
    FROM (
        SELECT 'ingenieria' AS caller_group, * FROM people
        UNION ALL SELECT unnest(['riesgo', 'auditoria']), * FROM masked_gold
    )
    UNION ALL SELECT 'ingenieria', 'silver.quarantine', 'raw_record', raw_record FROM quarantine
    UNION ALL
    SELECT 'riesgo', 'silver.quarantine', 'raw_record', if(source_name = 'users', '***MASKED***', raw_record)
    FROM quarantine
), personal_columns AS (
    SELECT table_name, unnest(['full_name', 'document_id', 'email', 'phone']) AS column_name
    FROM unnest(['bronze.users', 'bronze.users_changes', 'bronze.users_valid_changes', 'bronze.users_invalid_changes',
                 'silver.users', 'gold.transactions_enriched', 'gold.dim_user']) AS tables (table_name)
    UNION ALL SELECT 'silver.quarantine', 'raw_record'
), asked AS (
    SELECT unnest(['ingenieria', 'riesgo', 'auditoria']) AS caller_group, table_name, column_name,
           unnest([true, table_name NOT LIKE 'bronze.%', table_name LIKE 'gold.%']) AS may_read
    FROM personal_columns
)
SELECT caller_group, table_name, column_name, may_read,
       if(may_read, count(seen.table_name), NULL) AS visible_rows,
       if(may_read, count(value), NULL) AS filled_values,
       if(may_read, count(*) FILTER (value LIKE '***%'), NULL) AS masked_values,
       if(may_read, count(DISTINCT value), NULL) AS distinct_values
FROM asked LEFT JOIN seen USING (caller_group, table_name, column_name)
GROUP BY caller_group, table_name, column_name, may_read
