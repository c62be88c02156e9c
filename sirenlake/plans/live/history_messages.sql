-- The messages that the stored incidents would have sent, without their ids.
SELECT
    list_max([entered_at, dispatched_at, arrived_at, closed_at][:stage + 1]) AS received_at,
    stage,
    cad_evnt_id, create_date, incident_date, incident_time, nypd_pct_cd, boro_nm, patrl_boro_nm,
    geo_cd_x, geo_cd_y, radio_code, typ_desc, cip_jobs, add_ts,
    if(stage >= 1, disp_ts, NULL) AS disp_ts,
    if(stage >= 2, arrivd_ts, NULL) AS arrivd_ts,
    if(stage >= 3, closng_ts, NULL) AS closng_ts,
    latitude, longitude
FROM (SELECT *, unnest([0, 1, 2, 3]) AS stage FROM $parsed_incidents)
WHERE trim(cad_evnt_id, ' ') <> ''
    AND [entered_at, dispatched_at, arrived_at, closed_at][stage + 1] IS NOT NULL
