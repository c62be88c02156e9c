WITH formats (column_name, format) AS (
    VALUES
        ('create_date', '%m/%d/%Y'),
        ('incident_date', '%m/%d/%Y'),
        ('incident_time', '%H:%M:%S'),
        ('add_ts', '%m/%d/%Y %I:%M:%S %p'),
        ('disp_ts', '%m/%d/%Y %I:%M:%S %p'),
        ('arrivd_ts', '%m/%d/%Y %I:%M:%S %p'),
        ('closng_ts', '%m/%d/%Y %I:%M:%S %p'),
        ('geo_cd_x', 'grid'),
        ('geo_cd_y', 'grid')
), cells AS (
    SELECT *, true AS is_cell
    FROM raw_incidents UNPIVOT INCLUDE NULLS (t FOR column_name IN (COLUMNS(*)))
), judged AS (
    SELECT *, t NOT LIKE '%/0000%' AND CASE format
        WHEN 'grid' THEN regexp_full_match(t, '[1-9][0-9]{0,6}')
        WHEN '%m/%d/%Y' THEN strftime(try_strptime(t, '%m/%d/%Y'), '%m/%d/%Y') = t
        WHEN '%H:%M:%S' THEN strftime(try_strptime(t, '%H:%M:%S'), '%H:%M:%S') = t
        ELSE strftime(try_strptime(t, '%m/%d/%Y %I:%M:%S %p'), '%m/%d/%Y %I:%M:%S %p') = upper(t)
    END AS is_valid
    FROM formats LEFT JOIN cells USING (column_name)
)
SELECT
    column_name,
    count(is_cell) - count(t) AS null_rows,
    count(*) FILTER (trim(t, ' ') = '') AS blank_rows,
    count(*) FILTER (is_valid) AS valid_rows,
    count(t) - blank_rows - valid_rows AS invalid_rows
FROM judged
GROUP BY column_name
