WITH states AS (
    SELECT false AS refreshed, * FROM records_current_at_year_start
    UNION ALL
    SELECT true, * FROM current_records
), members AS (
    SELECT refreshed, [transaction_id, merchant_id, user_id, channel, transaction_date::VARCHAR] AS keys
    FROM states
    WHERE source_name = 'transactions'
), star (position, table_name) AS (
    VALUES (1, 'fact_transactions'), (2, 'dim_merchant'), (3, 'dim_user'), (4, 'dim_channel'), (5, 'dim_date')
), entries AS (
    SELECT refreshed, unnest(keys) AS member, generate_subscripts(keys, 1) AS position FROM members
)
SELECT table_name, count(DISTINCT member) FILTER (NOT refreshed) AS rows_created,
       count(DISTINCT member) FILTER (refreshed) AS rows_refreshed
FROM star
LEFT JOIN entries USING (position)
GROUP BY table_name
