SELECT boro_nm, count(*) AS total_incidents
FROM raw_incidents
WHERE boro_nm <> ''
GROUP BY ALL
