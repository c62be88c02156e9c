SELECT DISTINCT ON (cad_evnt_id)
    cad_evnt_id, create_date, incident_date, incident_time, nypd_pct_cd, boro_nm, patrl_boro_nm,
    geo_cd_x, geo_cd_y, radio_code, typ_desc, cip_jobs, add_ts, disp_ts, arrivd_ts, closng_ts,
    latitude, longitude,
    CASE
        WHEN closed_at IS NOT NULL THEN 3
        WHEN arrived_at IS NOT NULL THEN 2
        WHEN dispatched_at IS NOT NULL THEN 1
        ELSE 0
    END AS stage,
    msg_id,
    received_at
FROM $usable_messages
ORDER BY stage DESC, received_at DESC, msg_id DESC
