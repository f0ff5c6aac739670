WITH members AS (
    SELECT user_id, date_trunc('month', registration_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM current_users
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INT AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention_rate
FROM members
JOIN current_transactions USING (user_id)
WHERE status = 'aprobado' AND transaction_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
