-- The backlog of an hour peaks at its start or when an incident opens, so it is counted there.
WITH spans AS (
    SELECT
        boro_nm,
        entered_at,
        closed_at,
        unnest(range(date_trunc('hour', entered_at), closed_at, INTERVAL 1 HOUR)) AS hour_start
    FROM $parsed_incidents
    WHERE boro_nm <> '' AND date_diff('second', entered_at, closed_at) BETWEEN 1 AND 30 * 86400
), moments AS (
    SELECT boro_nm, hour_start, greatest(entered_at, hour_start) AS moment,
        count(*) FILTER (entered_at >= hour_start) AS opened
    FROM spans
    GROUP BY ALL
), levels AS (
    SELECT boro_nm, hour_start, moment, opened, count(*) AS open_rows
    FROM moments JOIN spans USING (boro_nm, hour_start)
    WHERE entered_at <= moment AND moment < closed_at
    GROUP BY ALL
)
SELECT
    boro_nm,
    hour_start,
    sum(opened)::BIGINT AS opened,
    max(if(moment = hour_start, open_rows, 0)) AS open_at_start,
    max(open_rows) AS peak_open
FROM levels
GROUP BY ALL
