WITH reversed AS (
    SELECT reference_id, currency, sum(amount) AS total
    FROM current_transactions
    WHERE is_reverse AND status = 'aprobado'
    GROUP BY ALL
)
SELECT r.transaction_id, r.reference_id, r.amount, o.amount AS original_amount,
       if(o.transaction_id IS NULL, NULL, coalesce(total, 0))::DECIMAL(28, 2) AS reversed_total,
       CASE WHEN o.transaction_id IS NULL THEN 'no_original'
            WHEN o.is_reverse THEN 'original_is_reversal'
            WHEN o.status <> 'aprobado' THEN 'original_not_approved'
            WHEN r.user_id <> o.user_id OR r.merchant_id <> o.merchant_id OR r.currency <> o.currency THEN 'mismatch'
            WHEN r.transaction_date < o.transaction_date THEN 'before_original'
            WHEN total > o.amount THEN 'over_reversed'
            ELSE 'ok' END AS finding
FROM current_transactions r
LEFT JOIN current_transactions o ON o.transaction_id = r.reference_id
LEFT JOIN reversed ON reversed.reference_id = o.transaction_id AND reversed.currency = o.currency
WHERE r.is_reverse
