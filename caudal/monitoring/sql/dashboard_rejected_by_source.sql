SELECT source_name, rejection_reason, count(*) AS rejected_records FROM quarantine GROUP BY ALL
