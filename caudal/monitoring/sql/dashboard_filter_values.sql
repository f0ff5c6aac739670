WITH offered AS (
    SELECT 'event_date' AS filter_name, event_date::VARCHAR AS filter_value,
           layer IN ('Bronze', 'Silver') AS passes, processed_records
    FROM dashboard_processed_by_layer
    UNION ALL
    SELECT 'layer', layer, event_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31', processed_records
    FROM dashboard_processed_by_layer
)
SELECT filter_name, filter_value, count(*) FILTER (passes) AS matching_rows,
       sum(if(passes, processed_records, 0))::BIGINT AS processed_records
FROM offered
GROUP BY ALL
