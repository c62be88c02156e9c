SELECT
    boro_nm,
    n AS incidents,
    minutes[(n * 50 + 99) // 100] AS p50_mins,
    minutes[(n * 90 + 99) // 100] AS p90_mins,
    minutes[(n * 99 + 99) // 100] AS p99_mins,
    minutes[n] AS max_mins
FROM (
    SELECT boro_nm, count(*) AS n, list_sort(list(response_time_mins)) AS minutes
    FROM $clean_rows
    GROUP BY ALL
)
