-- Every object of the merchant files, with its undeclared names. A broken file counts as one empty object.
WITH files AS (
    SELECT *, if(json_valid(file_text), file_text, 'null')::JSON AS content
    FROM landing_files
    WHERE source_name = 'merchants' AND regexp_matches(file_text, '\S')
), objects AS (
    SELECT source_name, file_path, arrived_at, unnest(CASE
               WHEN json_type(content) = 'OBJECT' THEN [content]
               WHEN json_type(content) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(content, '$[*]'))
                   THEN json_extract(content, '$[*]')
               ELSE ['{}'::JSON] END) AS record
    FROM files
)
SELECT source_name, file_path AS source_file, arrived_at AS ingested_at,
       make_timestamp(epoch_us(arrived_at))::DATE AS load_date, record,
       [name FOR name IN json_keys(json_merge_patch('{}', record)) IF name NOT IN (
           'merchant_id', 'merchant_name', 'category', 'country', 'affiliation_date', 'status', 'risk_level'
       )] AS undeclared,
       len(undeclared) > 0 AS is_rescued
FROM objects
