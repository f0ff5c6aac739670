-- The three raw tables in one, each record with its content as JSON.
WITH records AS (
    SELECT 'transactions' AS source_name, *, to_json(t) AS content FROM raw_transactions t
    UNION ALL BY NAME
    SELECT 'merchants' AS source_name, *, to_json(m) AS content FROM raw_merchants m
    UNION ALL BY NAME
    SELECT 'users' AS source_name, *, to_json(u) AS content FROM raw_users u
)
SELECT * EXCLUDE (content),
       json_merge_patch('{}', content, '{"source_file":null,"ingested_at":null}')::VARCHAR AS raw_record,
       make_timestamp(epoch_us(ingested_at))::DATE AS load_date
FROM records
