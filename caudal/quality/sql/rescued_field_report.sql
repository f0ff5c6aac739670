WITH carried AS (
    SELECT source_name, source_file, ingested_at, unnest(list_distinct(undeclared)) AS field_name FROM delimited_records
    UNION ALL
    SELECT source_name, source_file, ingested_at, unnest(undeclared) FROM json_records
)
SELECT source_name, field_name, count(*) AS record_count, count(DISTINCT source_file) AS file_count,
       min(ingested_at) AS first_arrived_at, max(ingested_at) AS last_arrived_at
FROM carried
GROUP BY ALL
