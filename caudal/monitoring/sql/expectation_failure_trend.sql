WITH elements AS (
    SELECT event_date, flow_name, unnest(json_extract(expectations_json, '$[*]')) AS element FROM quality_expectations
), reports AS (
    SELECT *, element ->> '$.passed_records' AS passed, element ->> '$.failed_records' AS failed
    FROM elements
    WHERE json_type(element) = 'OBJECT'
), totals AS (
    SELECT event_date, flow_name, element ->> '$.name' AS expectation_name, count(*) AS report_count,
           coalesce(sum(try_cast(passed AS BIGINT)) FILTER (passed SIMILAR TO '-?[0-9]+'), 0)::BIGINT AS passed_records,
           coalesce(sum(try_cast(failed AS BIGINT)) FILTER (failed SIMILAR TO '-?[0-9]+'), 0)::BIGINT AS failed_records
    FROM reports
    GROUP BY ALL
)
SELECT *, coalesce(failed_records / nullif(passed_records + failed_records, 0), 0) AS failure_rate FROM totals
