WITH stages AS (
    SELECT
        cip_jobs,
        unnest(['queue', 'travel', 'on_scene']) AS stage,
        unnest([
            date_diff('second', entered_at, dispatched_at),
            date_diff('second', dispatched_at, arrived_at),
            date_diff('second', arrived_at, closed_at)
        ]) AS duration
    FROM $parsed_incidents
)
SELECT
    cip_jobs,
    stage,
    count(*) - count(duration) AS unknown_rows,
    count(duration) - count(measured) AS implausible_rows,
    count(measured) AS measured_rows,
    avg(measured) AS avg_seconds,
    max(measured) AS max_seconds
FROM (SELECT *, if(duration BETWEEN 0 AND 30 * 86400, duration, NULL) AS measured FROM stages)
GROUP BY ALL
