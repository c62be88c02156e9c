WITH names AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS ordinal, unnest(fields) AS raw_name
    FROM $csv_fields
    WHERE record_no = 1
), tidied AS (
    SELECT *,
        replace(regexp_extract(raw_name, '(?s)^[\s\pZ]*(.*?)[\s\pZ]*\z', 1), '"', '') AS column_name
    FROM names
)
SELECT *,
    'string' AS data_type,
    true AS is_nullable,
    lower(column_name) IS NOT DISTINCT FROM [
        'cad_evnt_id', 'create_date', 'incident_date', 'incident_time', 'nypd_pct_cd',
        'boro_nm', 'patrl_boro_nm', 'geo_cd_x', 'geo_cd_y', 'radio_code', 'typ_desc',
        'cip_jobs', 'add_ts', 'disp_ts', 'arrivd_ts', 'closng_ts', 'latitude', 'longitude'
    ][ordinal] AS as_expected,
    count(*) OVER (PARTITION BY file_id, lower(column_name)) > 1 AS collides
FROM tidied
