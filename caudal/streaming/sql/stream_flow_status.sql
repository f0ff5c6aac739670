SELECT flow_name, layer, last(flow_status ORDER BY event_timestamp, event_id) AS flow_status,
       max(event_timestamp) AS last_event_at,
       max(event_timestamp) FILTER (flow_status = 'COMPLETED') AS last_completed_at,
       count(*) FILTER (flow_status = 'FAILED') AS failed_events
FROM flow_progress
WHERE flow_name IS NOT NULL AND flow_status IS NOT NULL
GROUP BY flow_name, layer
