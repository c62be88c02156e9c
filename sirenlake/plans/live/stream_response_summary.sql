WITH winners AS $stream_incident_upsert,
records AS (
    SELECT *, false AS is_live FROM raw_incidents ANTI JOIN winners USING (cad_evnt_id)
    UNION ALL
    SELECT * EXCLUDE (stage, msg_id, received_at), true FROM winners
)
SELECT
    boro_nm,
    hour_of_day,
    count(*) AS incidents,
    count(*) FILTER (is_live) AS live_incidents,
    count(*) FILTER (seconds > 600) AS slow_count,
    avg(response_time_mins) AS avg_response_mins
FROM $parsed_records
WHERE is_clean
GROUP BY ALL
