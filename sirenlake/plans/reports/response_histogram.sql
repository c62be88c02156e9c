SELECT boro_nm, within_mins, count(*) AS incidents, max(share) AS reached_share
FROM (
    SELECT
        boro_nm,
        ceil(seconds / 60)::INT AS within_mins,
        cume_dist() OVER (PARTITION BY boro_nm ORDER BY ceil(seconds / 60)) AS share
    FROM $clean_rows
)
GROUP BY ALL
