WITH memberships AS (
    SELECT source_name, is_valid,
           ingested_at - to_microseconds(epoch_us(ingested_at) % 21600000000) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM validated_records
)
SELECT source_name, window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS received_records,
       count(*) FILTER (NOT is_valid) AS rejected_records, rejected_records / received_records AS rejection_rate,
       received_records >= 20 AND 5 * rejected_records > received_records AS is_alert
FROM memberships
GROUP BY source_name, window_start
