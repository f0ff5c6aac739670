WITH compared AS (
    SELECT *, avg(rejected_transaction_count) OVER (PARTITION BY merchant_category) AS category_rate
    FROM transactions_enriched
)
SELECT merchant_id, merchant_category, risk_level, count(*) AS transaction_count, count(DISTINCT user_id) AS user_count,
       avg(rejected_transaction_count) AS decline_rate, avg(reverse_transaction_count) AS reverse_rate,
       avg(risk_score) AS mean_risk_score, max(category_rate) AS category_decline_rate
FROM compared
GROUP BY ALL
