SELECT load_date AS event_date, 'Silver' AS layer, source_name, rejection_reason, count(*) AS rejected_records
FROM quarantine
GROUP BY ALL
