SELECT
    cad_evnt_id, create_date, incident_date, incident_time, nypd_pct_cd, boro_nm, patrl_boro_nm,
    geo_cd_x, geo_cd_y, radio_code, typ_desc, cip_jobs, add_ts, disp_ts, arrivd_ts, closng_ts,
    latitude, longitude,
    CASE
        WHEN NOT has_keys THEN 'missing_key'
        WHEN NOT has_timestamps THEN 'missing_timestamp'
        WHEN dispatched_at IS NULL OR arrived_at IS NULL THEN 'invalid_timestamp'
        WHEN arrived_at <= dispatched_at THEN 'not_positive'
        ELSE 'too_long'
    END AS reason
FROM $parsed_incidents
WHERE NOT is_clean
