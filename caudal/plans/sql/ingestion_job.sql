SELECT * FROM transactions_enriched
