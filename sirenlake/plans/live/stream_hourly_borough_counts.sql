SELECT
    date_trunc('hour', entered_at) AS window_start,
    boro_nm,
    count(DISTINCT cad_evnt_id) AS incidents
FROM $usable_messages
WHERE boro_nm <> ''
    AND received_at BETWEEN entered_at - INTERVAL 2 HOURS AND entered_at + INTERVAL 2 HOURS
GROUP BY ALL
