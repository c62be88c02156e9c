SELECT
    date_trunc('hour', reported_at) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (minutes > 10) AS held_back
FROM $message_delays
WHERE abs(minutes) <= 30 * 1440
GROUP BY hour_start
HAVING messages >= 10 AND held_back > messages / 2
