WITH calls AS (
    SELECT geo_cd_x, geo_cd_y, cad_evnt_id, entered_at,
        lag(entered_at) OVER (PARTITION BY geo_cd_x, geo_cd_y ORDER BY entered_at) AS previous_at
    FROM $usable_messages
    WHERE is_located
        AND received_at BETWEEN entered_at - INTERVAL 2 HOURS AND entered_at + INTERVAL 2 HOURS
), numbered AS (
    SELECT *,
        count(*) FILTER (entered_at > previous_at + INTERVAL 1800 SECONDS)
            OVER (PARTITION BY geo_cd_x, geo_cd_y ORDER BY entered_at) AS burst
    FROM calls
)
SELECT
    geo_cd_x,
    geo_cd_y,
    min(entered_at) AS first_call_at,
    max(entered_at) AS last_call_at,
    count(DISTINCT cad_evnt_id) AS incidents
FROM numbered
GROUP BY geo_cd_x, geo_cd_y, burst
HAVING incidents >= 2
