WITH days AS (
    SELECT user_id, transaction_date, count(*) AS day_count, count(*) FILTER (status = 'rechazado') AS declined_count
    FROM current_transactions
    GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(sum(earlier.day_count), 0)::BIGINT AS prior_count
    FROM days today
    LEFT JOIN days earlier
           ON earlier.user_id = today.user_id
          AND earlier.transaction_date BETWEEN today.transaction_date - 28 AND today.transaction_date - 1
    GROUP BY ALL
)
SELECT *, day_count >= 10 AND 28 * day_count > 5 * prior_count AS is_burst FROM compared
