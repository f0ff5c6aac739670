SELECT event_date, layer, sum(processed_records)::BIGINT AS processed_records
FROM processed_records_by_layer
GROUP BY ALL
