-- Both ratios are cut after three decimals in whole numbers, and then rounded half up.
SELECT
    hour_of_day,
    count(*) AS total,
    (sum((response_time_mins * 1000)::BIGINT) // count(*) + 5) // 10 / 100 AS avg_response,
    (100000 * count(*) FILTER (seconds > 600) // count(*) + 5) // 10 / 100 AS slow_pct
FROM $clean_rows
GROUP BY ALL
