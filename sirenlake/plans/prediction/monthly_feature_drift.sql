WITH cells AS (
    SELECT
        date_trunc('month', incident_day)::DATE AS month_start,
        unnest(['boro_nm', 'typ_desc', 'hour_of_day', 'day_of_week', 'slow_response']) AS feature,
        [unnest([boro_nm, typ_desc, hour_of_day::TEXT, day_of_week::TEXT, slow_response::TEXT])]
            AS v
    FROM $clean_rows
    WHERE incident_day IS NOT NULL
), shares AS (
    SELECT month_start, feature, v, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start, feature) AS share
    FROM cells
    GROUP BY month_start, feature, v
), earlier AS (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, feature, v, share AS earlier_share
    FROM shares
)
SELECT
    month_start,
    feature,
    sum(n)::BIGINT AS incidents,
    sum(abs(coalesce(share, 0) - coalesce(earlier_share, 0))) / 2 AS distance,
    count(*) - count(earlier_share) AS new_values
FROM shares FULL JOIN earlier USING (month_start, feature, v)
GROUP BY ALL
HAVING count(share) > 0 AND count(earlier_share) > 0
