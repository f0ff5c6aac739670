WITH charges AS (
    SELECT *, transaction_id IN (SELECT reference_id FROM current_transactions WHERE is_reverse AND status = 'aprobado')
               AS is_reversed
    FROM approved_payments
)
SELECT user_id, merchant_id, transaction_date, currency, amount, count(*) AS charge_count,
       min(transaction_id) AS first_transaction_id,
       (amount::DECIMAL(28, 2) * (count(*) - 1))::DECIMAL(28, 2) AS excess_amount,
       count(*) FILTER (is_reversed) AS reversed_count
FROM charges
GROUP BY user_id, merchant_id, transaction_date, currency, amount
HAVING count(*) >= 2
