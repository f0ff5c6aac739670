WITH approved AS (
    SELECT *, transaction_date - lag(transaction_date) OVER (PARTITION BY user_id ORDER BY transaction_date) AS gap
    FROM current_transactions
    WHERE status = 'aprobado'
)
SELECT user_id, segment, count(transaction_id) AS transaction_count, count(DISTINCT transaction_date) AS active_days,
       count(DISTINCT merchant_id) AS merchant_count, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date, (DATE '2025-03-31' - last_date)::INT AS idle_days,
       nullif(max(gap), 0)::INT AS longest_gap_days
FROM current_users
LEFT JOIN approved USING (user_id)
GROUP BY user_id, segment
