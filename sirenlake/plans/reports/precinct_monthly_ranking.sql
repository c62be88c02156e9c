WITH months AS (
    SELECT
        date_trunc('month', incident_day)::DATE AS month_start,
        nypd_pct_cd,
        count(*) AS incidents,
        sum(slow_response) / count(*) AS slow_share
    FROM $clean_rows
    WHERE trim(nypd_pct_cd, ' ') <> '' AND incident_day IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    (
        SELECT 1 + count(*) FROM months o
        WHERE o.month_start = m.month_start AND o.slow_share > m.slow_share
    )::INT AS slow_rank,
    p.slow_share AS previous_slow_share
FROM months m
LEFT JOIN months p
    ON p.nypd_pct_cd = m.nypd_pct_cd AND p.month_start + INTERVAL 1 MONTH = m.month_start
