WITH rescued AS (
    SELECT source_file FROM delimited_records WHERE is_rescued
    UNION ALL
    SELECT source_file FROM json_records WHERE is_rescued
), files AS (
    SELECT *, source_name IN ('transactions', 'merchants', 'users') AS is_declared,
           first(file_path) OVER (PARTITION BY source_name, file_text ORDER BY arrived_at, file_path) AS original
    FROM landing_files
)
SELECT file_path, source_name, arrived_at, is_declared,
       if(is_declared, (SELECT count(*) FROM validated_records WHERE source_file = file_path), NULL) AS record_count,
       if(is_declared, (SELECT count(*) FROM rescued WHERE source_file = file_path), NULL) AS rescued_count,
       if(is_declared, (SELECT count(*) FROM quarantine WHERE source_file = file_path), NULL) AS invalid_count,
       if(file_text <> '' AND original <> file_path, original, NULL) AS copy_of
FROM files
