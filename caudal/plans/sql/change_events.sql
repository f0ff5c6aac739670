SELECT source_name, 'UPSERT' AS cdc_operation, ingested_at AS sequence_ts, sha256(raw_record) AS record_hash,
       raw_record, source_file, load_date
FROM delivered_records
