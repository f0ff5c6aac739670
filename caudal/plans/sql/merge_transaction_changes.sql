-- A key was updated exactly if its winner over all rows lies after the stored state.
SELECT final.transaction_id,
       CASE WHEN stored.record_key IS NULL THEN 'insert'
            WHEN final.ingested_at > stored.ingested_at THEN 'update'
            ELSE 'unchanged' END AS merge_action,
       stored.status AS old_status, final.status AS new_status, stored.amount AS old_amount, final.amount AS new_amount
FROM current_transactions final
LEFT JOIN records_current_at_year_start stored
       ON stored.source_name = 'transactions' AND stored.record_key = final.transaction_id
WHERE final.load_date >= DATE '2024-12-01'
