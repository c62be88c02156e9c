SELECT
    boro_nm,
    is_night,
    is_weekend,
    count(*) AS incidents,
    count(*) FILTER (seconds > 600) AS slow_count,
    avg(response_time_mins) AS avg_response_mins
FROM $clean_rows
GROUP BY CUBE (boro_nm, is_night, is_weekend)
HAVING count(*) > 0
