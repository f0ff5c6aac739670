SELECT * FROM current_transactions
