WITH records AS $merge_revisions
SELECT
    incident_day,
    count(*) - count(seconds) AS rows_before,
    count(seconds) AS rows_after,
    count(*) FILTER (seconds > 600) AS slow_after,
    coalesce(sum(seconds), 0)::BIGINT AS seconds_after
FROM (
    SELECT incident_day, seconds FROM $parsed_records WHERE is_clean
    UNION ALL
    SELECT incident_day, NULL FROM $clean_rows
)
GROUP BY ALL
