WITH calls AS (SELECT * FROM $parsed_incidents WHERE trim(nypd_pct_cd, ' ') <> '')
SELECT
    cad_evnt_id,
    nypd_pct_cd,
    dispatched_at,
    seconds AS response_seconds,
    (
        SELECT count(*) FROM calls o
        WHERE o.nypd_pct_cd = c.nypd_pct_cd
            AND o.entered_at >= c.dispatched_at - INTERVAL 1 HOUR AND o.entered_at < c.dispatched_at
    ) AS calls_last_hour,
    (
        SELECT avg(o.seconds) FROM calls o
        WHERE o.nypd_pct_cd = c.nypd_pct_cd AND o.is_clean
            AND o.arrived_at >= c.dispatched_at - INTERVAL 1 DAY AND o.arrived_at < c.dispatched_at
    ) AS recent_avg_seconds
FROM calls c
WHERE is_clean
