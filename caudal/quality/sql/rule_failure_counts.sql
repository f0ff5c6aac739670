WITH failures AS (
    SELECT source_name, load_date, unnest(errors) AS rule_message, len(errors) AS broken FROM validated_records
), days AS (
    SELECT source_name, load_date, count(*) AS checked_records FROM validated_records GROUP BY ALL
)
SELECT source_name, load_date, rule_message, count(*) AS failed_records, count(*) FILTER (broken = 1) AS sole_failures,
       checked_records, count(*) / checked_records AS failure_rate
FROM failures
JOIN days USING (source_name, load_date)
GROUP BY source_name, load_date, rule_message, checked_records
