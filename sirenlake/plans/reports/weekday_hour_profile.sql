SELECT
    day_of_week,
    hour_of_day,
    count(is_clean) AS calls,
    count(*) FILTER (is_clean) AS clean_rows,
    avg(response_time_mins) FILTER (is_clean) AS avg_response_mins,
    avg(slow_response) FILTER (is_clean) AS slow_share
FROM (
    SELECT (range // 24 + 1)::INT AS day_of_week, (range % 24)::INT AS hour_of_day FROM range(168)
)
LEFT JOIN $parsed_incidents USING (day_of_week, hour_of_day)
GROUP BY ALL
