SELECT t.transaction_id, t.transaction_date, strftime(t.transaction_date, '%Y%m%d')::INT AS date_key,
       year(t.transaction_date)::INT AS year, quarter(t.transaction_date)::INT AS quarter,
       month(t.transaction_date)::INT AS month, week(t.transaction_date)::INT AS week_of_year,
       day(t.transaction_date)::INT AS day_of_month, t.user_id, t.merchant_id,
       list_position(['web', 'app', 'pos'], t.channel)::INT AS channel_id, t.channel,
       ['Web', 'App', 'POS'][channel_id] AS channel_name, t.amount, t.currency, 1 AS transaction_count,
       (t.status = 'aprobado')::INT AS approved_transaction_count,
       (t.status = 'rechazado')::INT AS rejected_transaction_count,
       (t.status = 'pendiente')::INT AS pending_transaction_count, t.is_reverse::INT AS reverse_transaction_count,
       p.points + 25 * rejected_transaction_count + 15 * reverse_transaction_count AS risk_score,
       t.transaction_type, t.status, t.reference_id, t.is_reverse,
       m.merchant_name, m.category AS merchant_category, m.country AS merchant_country, m.affiliation_date,
       m.status AS merchant_status, m.risk_level, u.full_name, u.document_id, u.email, u.phone,
       u.country AS user_country, u.segment AS user_segment, u.registration_date,
       t.source_file, t.ingested_at, t.load_date
FROM current_transactions t
LEFT JOIN current_merchants m USING (merchant_id)
LEFT JOIN current_users u USING (user_id)
JOIN risk_level_points p ON p.level IS NOT DISTINCT FROM m.risk_level
