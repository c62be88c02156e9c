SELECT
    cad_evnt_id,
    dispatched_at,
    first(boro_nm ORDER BY received_at, msg_id) AS boro_nm,
    greatest(deadline, min(received_at)) AS alert_at
FROM (SELECT *, dispatched_at + INTERVAL 600 SECONDS AS deadline FROM $usable_messages)
WHERE dispatched_at IS NOT NULL
GROUP BY cad_evnt_id, dispatched_at, deadline
HAVING count(coalesce(arrived_at, closed_at)) FILTER (received_at <= deadline) = 0
