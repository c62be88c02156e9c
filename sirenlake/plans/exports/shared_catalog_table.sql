WITH names AS (
    SELECT unnest(listed) AS column_name, generate_subscripts(listed, 1)::INT AS ordinal
    FROM (SELECT [
        'cad_evnt_id', 'create_date', 'incident_date', 'incident_time', 'nypd_pct_cd',
        'boro_nm', 'patrl_boro_nm', 'geo_cd_x', 'geo_cd_y', 'radio_code', 'typ_desc',
        'cip_jobs', 'add_ts', 'disp_ts', 'arrivd_ts', 'closng_ts', 'latitude', 'longitude'
    ] AS listed)
), lines AS (
    SELECT string_split(line_text, ',') AS pieces
    FROM export_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
)
SELECT
    column_name,
    ordinal,
    'string' AS data_type,
    count(pieces) AS total_rows,
    count(pieces) - count(pieces[ordinal]) AS null_rows,
    count(*) FILTER (pieces[ordinal] = '') AS empty_rows,
    max(length(pieces[ordinal]))::INT AS max_length
FROM names LEFT JOIN lines ON true
GROUP BY column_name, ordinal
