WITH mentions AS (
    SELECT unnest(['merchants', 'users']) AS source_name, unnest([merchant_id, user_id]) AS missing_id, transaction_date
    FROM current_transactions
), orphans AS (
    SELECT m.source_name, missing_id, count(*) AS transaction_count,
           min(m.transaction_date) AS first_date, max(m.transaction_date) AS last_date
    FROM mentions m
    ANTI JOIN current_records known ON known.source_name = m.source_name AND known.record_key = missing_id
    GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT 1 FROM validated_records sent WHERE sent.source_name = o.source_name AND record_key = missing_id
) AS was_quarantined
FROM orphans o
