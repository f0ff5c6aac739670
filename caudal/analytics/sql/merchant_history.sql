WITH starts AS (
    SELECT *
    FROM merchant_states
    WINDOW loads AS (PARTITION BY merchant_id ORDER BY ingested_at)
    QUALIFY status IS DISTINCT FROM lag(status) OVER loads OR risk_level IS DISTINCT FROM lag(risk_level) OVER loads
)
SELECT merchant_id, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY merchant_id ORDER BY ingested_at) AS valid_to,
       status, risk_level, valid_to IS NULL AS is_current
FROM starts
