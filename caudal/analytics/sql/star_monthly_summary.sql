SELECT year, month, channel_group, category, risk_segment, currency, count(*) AS transaction_count,
       sum(amount)::DECIMAL(28, 2) AS total_amount,
       sum(if(status = 'aprobado', amount, 0))::DECIMAL(28, 2) AS approved_amount,
       avg(approved_transaction_count) AS approval_rate, avg(reverse_rate) AS reverse_rate,
       avg(risk_score) AS mean_risk_score
FROM fact_transactions
JOIN dim_date USING (date_key)
JOIN dim_channel USING (channel_id)
JOIN dim_merchant USING (merchant_id)
JOIN dim_user USING (user_id)
GROUP BY ALL
