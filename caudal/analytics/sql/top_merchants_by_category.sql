WITH volumes AS (
    SELECT merchant_category, currency, merchant_id, merchant_name, sum(amount)::DECIMAL(28, 2) AS paid_amount
    FROM approved_payments
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY merchant_category, currency ORDER BY paid_amount DESC))::INT AS volume_rank,
       paid_amount / sum(paid_amount) OVER (PARTITION BY merchant_category, currency) AS volume_share
FROM volumes
QUALIFY volume_rank <= 5
