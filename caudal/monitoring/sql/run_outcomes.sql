WITH events AS (
    SELECT *, json_extract_string(
               CASE WHEN event_type = 'update_progress' AND json_valid(details) THEN details END,
               '$.update_progress.state'
           ) AS state
    FROM flow_event_log
)
SELECT origin.update_id AS update_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds, count(*) AS event_count,
       count(*) FILTER (log_level = 'ERROR') AS error_count,
       last(state ORDER BY event_ts, event_id) FILTER (state IS NOT NULL) AS final_state
FROM events
WHERE origin.update_id IS NOT NULL
GROUP BY origin.update_id
