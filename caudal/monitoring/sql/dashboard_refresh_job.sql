SELECT sum(processed_records)::BIGINT AS total_processed_records,
       (SELECT nullif(count(*), 0) FROM quarantine) AS total_rejected_records,
       coalesce(sum(rejected_records) / nullif(sum(processed_records), 0), 0) AS overall_rejection_rate
FROM rejection_rate_by_layer
