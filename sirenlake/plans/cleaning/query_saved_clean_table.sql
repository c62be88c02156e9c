SELECT 'table' AS report, 'all' AS group_key, 'count' AS measure, count(*)::DOUBLE AS amount
FROM $clean_rows
UNION ALL
SELECT 'borough', boro_nm, measure, amount
FROM $response_by_borough UNPIVOT (
    amount FOR measure IN (total_incidents, avg_response_mins, slow_count)
)
UNION ALL
SELECT 'hour', coalesce(hour_of_day::VARCHAR, 'unknown'), measure, amount
FROM $response_by_hour UNPIVOT (amount FOR measure IN (total, avg_response, slow_pct))
UNION ALL
SELECT 'label', slow_response::VARCHAR, 'count', "count" FROM $label_balance
