SELECT source_name, 'silver.' || source_name AS target_table, rejection_reason, raw_record, source_file, load_date
FROM validated_records
WHERE NOT is_valid
