-- Walks outwards from the ends of the chains; whatever is never reached hangs on a loop.
WITH RECURSIVE reached (transaction_id, root_id, steps) AS (
    SELECT r.transaction_id, o.transaction_id, (o.transaction_id IS NOT NULL)::INT
    FROM current_transactions r
    LEFT JOIN current_transactions o ON o.transaction_id = r.reference_id
    WHERE r.is_reverse AND o.is_reverse IS NOT TRUE
    UNION ALL
    SELECT r.transaction_id, root_id, steps + 1
    FROM reached
    JOIN current_transactions r ON r.reference_id = reached.transaction_id
)
SELECT transaction_id,
       CASE WHEN root_id IS NOT NULL THEN 'resolved' WHEN steps IS NOT NULL THEN 'dangling' ELSE 'cycle' END AS outcome,
       root_id, steps AS chain_length
FROM current_transactions
LEFT JOIN reached USING (transaction_id)
WHERE is_reverse
