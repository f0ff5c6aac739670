WITH seen AS (
    SELECT DISTINCT transaction_id, reference_id, is_reverse, ingested_at FROM validated_transactions WHERE is_valid
)
SELECT r.transaction_id AS reversal_id, o.transaction_id AS original_id,
       min(greatest(r.ingested_at, o.ingested_at)) AS first_matched_at
FROM seen r
JOIN seen o ON o.transaction_id = r.reference_id
WHERE r.is_reverse AND NOT o.is_reverse AND abs(epoch_us(r.ingested_at) - epoch_us(o.ingested_at)) <= 720 * 3600000000
GROUP BY ALL
