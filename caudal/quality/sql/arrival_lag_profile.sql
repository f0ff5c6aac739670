WITH arrivals AS (
    SELECT date_trunc('month', load_date)::DATE AS load_month, channel, (load_date - transaction_date)::INT AS lag
    FROM validated_transactions
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, source_file, record_hash) = 1
)
SELECT load_month, channel, count(*) AS transaction_count, count(*) FILTER (lag > 2) AS late_count,
       count(*) FILTER (lag < 0) AS future_count,
       list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS median_lag_days,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag_days
FROM arrivals
GROUP BY ALL
