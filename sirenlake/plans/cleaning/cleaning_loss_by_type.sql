SELECT
    typ_desc,
    count(*) AS total_rows,
    count(*) - count(nullif(arrivd_ts, '')) AS missing_arrival,
    count(*) FILTER (arrived_at = dispatched_at) AS instant_arrival,
    count(*) FILTER (is_clean) AS clean_rows,
    clean_rows / total_rows AS kept_share
FROM $parsed_incidents
GROUP BY typ_desc
