SELECT e.* REPLACE (u.full_name AS full_name, u.document_id AS document_id, u.email AS email, u.phone AS phone)
FROM transactions_enriched e
LEFT JOIN users_masked u ON u.user_id = e.user_id
