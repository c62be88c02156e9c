SELECT DISTINCT ON (boro_nm, incident_day)
    boro_nm,
    incident_day,
    count(*) OVER same_day AS incidents,
    avg(response_time_mins) OVER same_day AS avg_response_mins,
    count(*) OVER last_week AS incidents_7d,
    avg(response_time_mins) OVER last_week AS avg_response_mins_7d,
    avg(slow_response) OVER last_week AS slow_share_7d
FROM $clean_rows
WHERE incident_day IS NOT NULL
WINDOW
    same_day AS (PARTITION BY boro_nm, incident_day),
    last_week AS (PARTITION BY boro_nm ORDER BY incident_day RANGE INTERVAL 6 DAYS PRECEDING)
