SELECT e.transaction_id,
       (m.merchant_name, m.category, m.country, m.affiliation_date, m.status, m.risk_level) IS DISTINCT FROM
       (e.merchant_name, e.merchant_category, e.merchant_country, e.affiliation_date, e.merchant_status, e.risk_level)
           AS merchant_changed,
       (u.full_name, u.document_id, u.email, u.phone, u.country, u.segment, u.registration_date) IS DISTINCT FROM
       (e.full_name, e.document_id, e.email, e.phone, e.user_country, e.user_segment, e.registration_date)
           AS user_changed,
       p.points + 25 * e.rejected_transaction_count + 15 * e.reverse_transaction_count AS old_risk_score,
       e.risk_score AS new_risk_score
FROM transactions_enriched e
LEFT JOIN records_current_at_year_start m ON m.source_name = 'merchants' AND m.record_key = e.merchant_id
LEFT JOIN records_current_at_year_start u ON u.source_name = 'users' AND u.record_key = e.user_id
JOIN risk_level_points p ON p.level IS NOT DISTINCT FROM m.risk_level
WHERE merchant_changed OR user_changed
