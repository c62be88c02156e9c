SELECT
    file_id,
    nullif(fields[1], '') AS cad_evnt_id,
    nullif(fields[2], '') AS create_date,
    nullif(fields[3], '') AS incident_date,
    nullif(fields[4], '') AS incident_time,
    nullif(fields[5], '') AS nypd_pct_cd,
    nullif(fields[6], '') AS boro_nm,
    nullif(fields[7], '') AS patrl_boro_nm,
    nullif(fields[8], '') AS geo_cd_x,
    nullif(fields[9], '') AS geo_cd_y,
    nullif(fields[10], '') AS radio_code,
    nullif(fields[11], '') AS typ_desc,
    nullif(fields[12], '') AS cip_jobs,
    nullif(fields[13], '') AS add_ts,
    nullif(fields[14], '') AS disp_ts,
    nullif(fields[15], '') AS arrivd_ts,
    nullif(fields[16], '') AS closng_ts,
    nullif(fields[17], '') AS latitude,
    nullif(fields[18], '') AS longitude
FROM $csv_fields
WHERE record_no > 1
