SELECT t.transaction_id, t.merchant_id, m.merchant_id IS NOT NULL AS merchant_known, m.risk_level AS risk_level_then,
       p.points + 25 * rejected_transaction_count + 15 * reverse_transaction_count AS risk_score_then,
       t.risk_score AS risk_score_now
FROM transactions_enriched t
ASOF LEFT JOIN merchant_states m ON m.merchant_id = t.merchant_id AND t.ingested_at >= m.ingested_at
JOIN risk_level_points p ON p.level IS NOT DISTINCT FROM m.risk_level
