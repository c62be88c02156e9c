WITH days AS (
    SELECT boro_nm, incident_day, count(*) AS calls
    FROM $parsed_incidents
    WHERE boro_nm <> '' AND incident_day IS NOT NULL
    GROUP BY ALL
), looking_back AS (
    SELECT *, incident_day - unnest(range(1, 29))::INT AS earlier_day
    FROM days d
    WHERE incident_day >= (SELECT min(incident_day) + 28 FROM days e WHERE e.boro_nm = d.boro_nm)
), baselines AS (
    SELECT d.boro_nm, d.incident_day, d.calls, coalesce(e.calls, 0) AS n
    FROM looking_back d
    LEFT JOIN days e ON e.boro_nm = d.boro_nm AND e.incident_day = d.earlier_day
)
SELECT
    boro_nm,
    incident_day,
    calls,
    avg(n) AS baseline_mean,
    stddev_pop(n) AS baseline_sd,
    calls >= 5 AND sum(calls - n) > 0
        AND sum(calls - n) * sum(calls - n) > 9 * (28 * sum(n * n) - sum(n) * sum(n)) AS is_surge
FROM baselines
GROUP BY boro_nm, incident_day, calls
