WITH checks AS (
    SELECT source_name, list_bool_and([result.holds IS TRUE FOR result IN results]) AS is_valid,
           unnest(results) AS result
    FROM rule_results
)
SELECT 'bronze.' || source_name || '_valid_changes' AS flow_name, result.rule AS rule_message,
       count(*) AS input_rows, count(*) FILTER (is_valid) AS output_rows,
       count(*) FILTER (result.holds) AS passed_records, count(*) FILTER (result.holds IS NOT TRUE) AS failed_records
FROM checks
GROUP BY ALL
