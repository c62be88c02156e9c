WITH waits AS (
    SELECT boro_nm, true AS arrived, ceil(seconds / 60)::INT AS within_mins
    FROM $clean_rows
    UNION ALL
    SELECT boro_nm, false, least(ceil(date_diff('second', dispatched_at, closed_at) / 60), 120)::INT
    FROM $parsed_incidents
    WHERE has_keys AND coalesce(arrivd_ts, '') = '' AND closed_at > dispatched_at
), minutes AS (
    SELECT
        boro_nm,
        within_mins,
        count(*) FILTER (arrived) AS arrivals,
        count(*) FILTER (NOT arrived) AS closed_unreached
    FROM waits
    GROUP BY ALL
), at_risk AS (
    SELECT m.*, sum(later.arrivals + later.closed_unreached)::BIGINT AS waiting
    FROM minutes m
    JOIN minutes later ON later.boro_nm = m.boro_nm AND later.within_mins >= m.within_mins
    GROUP BY ALL
)
SELECT *,
    1 - product((waiting - arrivals) / waiting) OVER (PARTITION BY boro_nm ORDER BY within_mins)
        AS reached_share
FROM at_risk
