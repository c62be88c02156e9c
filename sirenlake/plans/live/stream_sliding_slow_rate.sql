WITH responses AS (
    SELECT DISTINCT cad_evnt_id, boro_nm, dispatched_at, arrived_at, seconds, slow_response
    FROM $usable_messages
    WHERE is_clean
        AND received_at BETWEEN arrived_at - INTERVAL 2 HOURS AND arrived_at + INTERVAL 2 HOURS
), windows AS (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTES, arrived_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM responses
)
SELECT
    window_start,
    boro_nm,
    count(*) AS responses,
    avg(seconds) AS avg_seconds,
    avg(slow_response) AS slow_share
FROM windows
GROUP BY ALL
