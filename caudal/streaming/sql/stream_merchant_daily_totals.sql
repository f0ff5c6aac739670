SELECT merchant_id, transaction_date, currency, count(*) AS transaction_count,
       count(*) FILTER (status = 'pendiente') AS pending_count,
       sum(if(status = 'aprobado' AND transaction_type = 'pago', amount, 0))::DECIMAL(28, 2) AS paid_amount,
       sum(if(status = 'aprobado' AND is_reverse, amount, 0))::DECIMAL(28, 2) AS reversed_amount,
       (paid_amount - reversed_amount)::DECIMAL(28, 2) AS net_amount
FROM current_transactions
GROUP BY merchant_id, transaction_date, currency
