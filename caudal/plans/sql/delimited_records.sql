-- Every data line of the delimited files, as a map from header name to value, with its undeclared names.
WITH formats (source_name, pattern, delimiter, declared) AS (
    VALUES ('transactions', '("(?:[^"]|"")*"|[^,]*),', ',',
            ['transaction_id', 'user_id', 'merchant_id', 'channel', 'transaction_type', 'amount', 'currency',
             'transaction_date', 'status', 'reference_id']),
           ('users', '("(?:[^"]|"")*"|[^|]*)[|]', '|',
            ['user_id', 'full_name', 'document_id', 'email', 'phone', 'country', 'segment', 'registration_date'])
), files AS (
    SELECT * EXCLUDE (file_text),
           [[if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all(line || delimiter, pattern, 1)]
            FOR line IN regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n')
            IF regexp_matches(line, '\S')] AS lines
    FROM landing_files
    JOIN formats USING (source_name)
), data_lines AS (
    SELECT * EXCLUDE (lines), lines[1] AS header, unnest(lines[2:]) AS fields FROM files
)
SELECT source_name, file_path AS source_file, arrived_at AS ingested_at,
       make_timestamp(epoch_us(arrived_at))::DATE AS load_date,
       map(declared, [nullif(fields[list_position(header, name)], '') FOR name IN declared]) AS record,
       [name FOR name, place IN header IF name NOT IN declared AND fields[place] <> '']
           || if(len(fields) > len(header), ['(unnamed)'], []) AS undeclared,
       len(undeclared) > 0 OR len(fields) < len(header) AS is_rescued
FROM data_lines
