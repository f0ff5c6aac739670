SELECT source_name, record_key, count(*) FILTER (NOT is_valid) AS rejected_records,
       max(ingested_at) FILTER (NOT is_valid) AS last_rejected_at, max(ingested_at) FILTER (is_valid) AS last_valid_at,
       CASE WHEN last_valid_at >= last_rejected_at THEN 'recovered' WHEN last_valid_at < last_rejected_at THEN 'stale'
            ELSE 'missing' END AS outcome
FROM validated_records
WHERE record_key IS NOT NULL
GROUP BY source_name, record_key
HAVING NOT bool_and(is_valid)
