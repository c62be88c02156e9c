-- The mean is cut after three decimals in whole numbers, and then rounded half up.
SELECT
    boro_nm,
    count(*) AS total_incidents,
    (sum((response_time_mins * 1000)::BIGINT) // count(*) + 5) // 10 / 100 AS avg_response_mins,
    count(*) FILTER (seconds > 600) AS slow_count
FROM $clean_rows
GROUP BY ALL
