SELECT * FROM transactions_enriched WHERE transaction_type = 'pago' AND status = 'aprobado'
