WITH steps AS (
    SELECT transaction_id, lag(status) OVER versions AS from_status, status AS to_status,
           (epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER versions)) / 3.6e9 AS hours
    FROM validated_transactions
    WHERE is_valid
    WINDOW versions AS (PARTITION BY transaction_id ORDER BY ingested_at, source_file, record_hash)
)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT transaction_id) AS transaction_count,
       avg(hours) AS mean_hours
FROM steps
WHERE from_status <> to_status
GROUP BY ALL
