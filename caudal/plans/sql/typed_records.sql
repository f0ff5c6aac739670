-- Every delivered record, cleaned. A source has one date column, so the three share their parsing.
WITH trimmed AS (
    SELECT source_name, raw_record, source_file, ingested_at, load_date, amount,
           trim(COLUMNS(* EXCLUDE (source_name, raw_record, source_file, ingested_at, load_date, amount)), ' ')
               AS 'text_\0'
    FROM delivered_records
), present AS (
    SELECT source_name, raw_record, source_file, ingested_at, load_date, amount,
           -- What senders write when they have no value.
           CASE WHEN upper(COLUMNS('^text_(.*)')) NOT IN (
               '', 'N/A', 'NA', 'NULL', 'NONE', 'NODISPONIBLE', 'NO DISPONIBLE', 'NO_DISPONIBLE',
               'SIN_CORREO', 'SIN CORREO', 'SIN NOMBRE', 'DESCONOCIDO'
           ) THEN COLUMNS('^text_(.*)') END AS '\1'
    FROM trimmed
), parts AS (
    SELECT *, coalesce(transaction_date, affiliation_date, registration_date) AS date_text,
           CASE WHEN date_text LIKE '%0000%' THEN NULL
                WHEN date_text SIMILAR TO '\d{4}.\d\d.\d\d' THEN try_strptime(date_text, ['%Y-%m-%d', '%Y/%m/%d'])::DATE
                WHEN date_text SIMILAR TO '\d\d.\d\d.\d{4}' THEN try_strptime(date_text, ['%d/%m/%Y', '%d-%m-%Y'])::DATE
           END AS day,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM present
)
SELECT source_name, raw_record, source_file, ingested_at, load_date,
       transaction_id, user_id, merchant_id, reference_id, merchant_name, full_name, document_id,
       lower(channel) AS channel, lower(transaction_type) AS transaction_type, upper(currency) AS currency,
       lower(transaction_type) = 'reversa' AS is_reverse, lower(category) AS category, lower(email) AS email,
       money.amount, day AS transaction_date, day AS affiliation_date, day AS registration_date,
       CASE source_name || ' ' || lower(status)
            WHEN 'merchants active' THEN 'activo' WHEN 'merchants suspended' THEN 'suspendido' ELSE lower(status)
       END AS status,
       nullif(lower(risk_level), 'sin clasificar') AS risk_level,
       -- The other spellings in which countries and segments arrive.
       CASE WHEN upper(country) IN ('PER', 'PERU', 'PERÚ') THEN 'PE'
            WHEN upper(country) IN ('COL', 'COLOMBIA') THEN 'CO'
            WHEN upper(country) IN ('MEX', 'MEXICO', 'MÉXICO') THEN 'MX'
            WHEN upper(country) IN ('CHI', 'CHILE') THEN 'CL'
            WHEN upper(country) IN ('ARG', 'ARGENTINA') THEN 'AR'
            WHEN upper(country) IN ('ECU', 'ECUADOR') THEN 'EC'
            WHEN upper(country) IN ('BRA', 'BRASIL', 'BRAZIL') THEN 'BR'
            ELSE upper(country) END AS country,
       CASE WHEN lower(segment) IN ('standard', 'std', 'regular', 'estándar') THEN 'estandar'
            WHEN lower(segment) = 'vip' THEN 'premium'
            WHEN lower(segment) = 'new' THEN 'nuevo'
            ELSE lower(segment) END AS segment,
       CASE WHEN phone LIKE '+%' OR digits LIKE '51%' THEN '+' || digits
            WHEN length(digits) = 9 THEN '+51' || digits
            ELSE digits END AS phone
FROM parts
LEFT JOIN parsed_amounts money ON money.raw_amount = parts.amount
