WITH headers AS (
    SELECT file_id, list(lower(column_name) ORDER BY ordinal) AS names
    FROM $export_header_schema
    GROUP BY file_id
), records AS (
    SELECT
        file_id,
        nullif(fields[list_position(names, 'cad_evnt_id')], '') AS cad_evnt_id,
        nullif(fields[list_position(names, 'create_date')], '') AS create_date,
        nullif(fields[list_position(names, 'incident_date')], '') AS incident_date,
        nullif(fields[list_position(names, 'incident_time')], '') AS incident_time,
        nullif(fields[list_position(names, 'nypd_pct_cd')], '') AS nypd_pct_cd,
        nullif(fields[list_position(names, 'boro_nm')], '') AS boro_nm,
        nullif(fields[list_position(names, 'patrl_boro_nm')], '') AS patrl_boro_nm,
        nullif(fields[list_position(names, 'geo_cd_x')], '') AS geo_cd_x,
        nullif(fields[list_position(names, 'geo_cd_y')], '') AS geo_cd_y,
        nullif(fields[list_position(names, 'radio_code')], '') AS radio_code,
        nullif(fields[list_position(names, 'typ_desc')], '') AS typ_desc,
        nullif(fields[list_position(names, 'cip_jobs')], '') AS cip_jobs,
        nullif(fields[list_position(names, 'add_ts')], '') AS add_ts,
        nullif(fields[list_position(names, 'disp_ts')], '') AS disp_ts,
        nullif(fields[list_position(names, 'arrivd_ts')], '') AS arrivd_ts,
        nullif(fields[list_position(names, 'closng_ts')], '') AS closng_ts,
        nullif(fields[list_position(names, 'latitude')], '') AS latitude,
        nullif(fields[list_position(names, 'longitude')], '') AS longitude
    FROM $csv_fields JOIN headers USING (file_id)
    WHERE record_no > 1
)
SELECT
    file_id,
    cad_evnt_id, create_date, incident_date, incident_time, nypd_pct_cd, boro_nm, patrl_boro_nm,
    geo_cd_x, geo_cd_y, radio_code, typ_desc, cip_jobs, add_ts, disp_ts, arrivd_ts, closng_ts,
    latitude, longitude,
    response_time_mins, hour_of_day, day_of_week, is_night, is_weekend, slow_response
FROM $parsed_records
WHERE is_clean
