WITH pairs AS (
    SELECT 'radio_code' AS checked_column, radio_code AS code, typ_desc AS name FROM raw_incidents
    UNION ALL
    SELECT 'nypd_pct_cd', nypd_pct_cd, boro_nm FROM raw_incidents
), counted AS (
    SELECT *, count(*) AS n
    FROM pairs
    WHERE trim(code, ' ') <> '' AND trim(name, ' ') <> ''
    GROUP BY ALL
)
SELECT
    checked_column,
    code,
    first(name ORDER BY n DESC, name) AS usual_name,
    count(*) AS name_count,
    sum(n)::BIGINT AS row_count,
    row_count - first(n ORDER BY n DESC, name) AS conflicting_rows
FROM counted
GROUP BY checked_column, code
