SELECT left(incident_time, 2) AS hour_of_day, count(*) AS incidents
FROM raw_incidents
WHERE incident_time IS NOT NULL
GROUP BY ALL
