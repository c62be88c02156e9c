SELECT
    stage,
    count(*) AS messages,
    count(*) FILTER (minutes < 0) AS early,
    count(*) FILTER (minutes BETWEEN 0 AND 1) AS within_minute,
    count(*) FILTER (minutes > 1 AND minutes <= 10) AS within_ten_minutes,
    count(*) FILTER (minutes > 10 AND minutes <= 120) AS within_two_hours,
    count(*) FILTER (minutes > 120 AND minutes <= 1440) AS within_day,
    count(*) FILTER (minutes > 1440) AS later,
    count(*) - count(minutes) AS undated
FROM $message_delays
GROUP BY stage
