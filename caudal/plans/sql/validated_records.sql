WITH judged AS (
    SELECT * EXCLUDE (results), [result.rule FOR result IN results IF result.holds IS NOT TRUE] AS errors
    FROM rule_results
)
SELECT *, len(errors) = 0 AS is_valid, nullif(array_to_string(errors, '; '), '') AS rejection_reason,
       sha256(raw_record) AS record_hash,
       CASE source_name WHEN 'transactions' THEN transaction_id WHEN 'merchants' THEN merchant_id ELSE user_id
       END AS record_key
FROM judged
