WITH versions AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS business_month,
           last_day(transaction_date) + 2 AS closed_on,
           lead(load_date) OVER (
               PARTITION BY transaction_id ORDER BY ingested_at, source_file, record_hash
           ) AS replaced_on
    FROM validated_transactions
    WHERE is_valid
), payments AS (
    SELECT *, replaced_on IS NULL AS is_current,
           load_date <= closed_on AND (is_current OR replaced_on > closed_on) AS was_current_at_close
    FROM versions
    WHERE transaction_type = 'pago' AND status = 'aprobado'
)
SELECT business_month, currency,
       count(*) FILTER (was_current_at_close) AS closed_count,
       sum(if(was_current_at_close, amount, 0))::DECIMAL(28, 2) AS closed_amount,
       count(*) FILTER (is_current) AS payment_count,
       sum(if(is_current, amount, 0))::DECIMAL(28, 2) AS paid_amount,
       (paid_amount - closed_amount)::DECIMAL(28, 2) AS restated_amount
FROM payments
WHERE is_current OR was_current_at_close
GROUP BY business_month, currency
