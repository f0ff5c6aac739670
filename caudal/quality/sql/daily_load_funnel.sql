WITH numbered AS (
    SELECT *, row_number() OVER versions AS version,
           count(*) OVER (PARTITION BY source_name, record_key, is_valid) AS last
    FROM validated_records
    WINDOW versions AS (PARTITION BY source_name, record_key, is_valid ORDER BY ingested_at, source_file, record_hash)
)
SELECT source_name, load_date, count(*) AS received_records, count(*) FILTER (NOT is_valid) AS rejected_records,
       count(*) FILTER (is_valid AND version < last) AS superseded_records,
       count(*) FILTER (is_valid AND version = last) AS current_records,
       count(*) FILTER (is_valid AND version = 1) AS new_keys, rejected_records / received_records AS rejection_rate
FROM numbered
GROUP BY source_name, load_date
