SELECT
    boro_nm,
    count(*) AS total_incidents,
    count(nullif(arrivd_ts, '')) AS has_arrival,
    total_incidents - has_arrival AS missing_arrival
FROM raw_incidents
WHERE boro_nm <> ''
GROUP BY ALL
