SELECT source_name,
       lag(ingested_at) OVER (PARTITION BY source_name ORDER BY ingested_at) AS silent_from,
       ingested_at AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 3600e6 AS silent_hours
FROM delivered_records
QUALIFY silent_hours > 12
