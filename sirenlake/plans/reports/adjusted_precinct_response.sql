WITH RECURSIVE responses AS (
    SELECT
        nypd_pct_cd,
        typ_desc,
        response_time_mins AS minutes,
        avg(response_time_mins) OVER () AS overall
    FROM $clean_rows
    WHERE trim(nypd_pct_cd, ' ') <> ''
), effects (iteration, nypd_pct_cd, effect) AS (
    SELECT DISTINCT 0, nypd_pct_cd, 0::DOUBLE FROM responses
    UNION ALL
    SELECT iteration + 1, nypd_pct_cd, avg(minutes - overall - type_effect)
    FROM (
        SELECT *, avg(minutes - overall - effect) OVER (PARTITION BY typ_desc) AS type_effect
        FROM responses JOIN effects USING (nypd_pct_cd)
        WHERE iteration < 10
    )
    GROUP BY iteration, nypd_pct_cd
)
SELECT
    nypd_pct_cd,
    count(*) AS incidents,
    avg(minutes) AS avg_response_mins,
    any_value(overall + effect) AS adjusted_mins
FROM responses JOIN effects USING (nypd_pct_cd)
WHERE iteration = 10
GROUP BY nypd_pct_cd
