SELECT h.merchant_id, h.valid_from, currency, h.status AS merchant_status, count(*) AS payment_count,
       sum(amount)::DECIMAL(28, 2) AS paid_amount
FROM approved_payments p
JOIN merchant_history h ON h.merchant_id = p.merchant_id
WHERE h.status IN ('suspendido', 'inactivo')
  AND epoch_us(transaction_date) >= epoch_us(valid_from)
  AND (is_current OR epoch_us(transaction_date) < epoch_us(valid_to))
GROUP BY ALL
