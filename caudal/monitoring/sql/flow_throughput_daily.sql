SELECT event_date, flow_name, layer, count(*) AS event_count,
       sum(input_rows)::BIGINT AS input_rows, sum(output_rows)::BIGINT AS output_rows,
       count(*) FILTER (flow_status = 'COMPLETED') AS completed_events,
       count(*) FILTER (flow_status = 'FAILED') AS failed_events
FROM flow_progress
GROUP BY ALL
