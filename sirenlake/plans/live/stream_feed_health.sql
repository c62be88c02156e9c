SELECT
    date_trunc('hour', received_at) AS window_start,
    sum(copies)::BIGINT AS deliveries,
    count(*) AS messages,
    count(*) FILTER (status <> 'ok') AS unusable,
    count(*) FILTER (status = 'ok' AND coalesce(boro_nm, '') = '') AS null_borough,
    count(*) FILTER (status = 'ok' AND coalesce(typ_desc, '') = '') AS null_type,
    count(*) FILTER (status = 'ok' AND coalesce(arrivd_ts, '') = '') AS null_arrival,
    count(*) FILTER (status = 'ok' AND coalesce(disp_ts, '') = '') AS null_dispatch
FROM $stream_feed_ingest
JOIN (SELECT msg_id, count(*) AS copies FROM incident_feed GROUP BY ALL) USING (msg_id)
GROUP BY ALL
