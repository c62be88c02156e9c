SELECT
    cad_evnt_id, create_date, incident_date, incident_time, nypd_pct_cd, boro_nm, patrl_boro_nm,
    geo_cd_x, geo_cd_y, radio_code, typ_desc, cip_jobs, add_ts, disp_ts, arrivd_ts, closng_ts,
    latitude, longitude,
    count(*) OVER (PARTITION BY cad_evnt_id) AS source_rows
FROM $parsed_incidents
WHERE trim(cad_evnt_id, ' ') <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY cad_evnt_id
    ORDER BY
        closed_at DESC NULLS LAST,
        create_date NULLS FIRST, incident_date NULLS FIRST, incident_time NULLS FIRST,
        nypd_pct_cd NULLS FIRST, boro_nm NULLS FIRST, patrl_boro_nm NULLS FIRST,
        geo_cd_x NULLS FIRST, geo_cd_y NULLS FIRST, radio_code NULLS FIRST,
        typ_desc NULLS FIRST, cip_jobs NULLS FIRST, add_ts NULLS FIRST, disp_ts NULLS FIRST,
        arrivd_ts NULLS FIRST, closng_ts NULLS FIRST, latitude NULLS FIRST,
        longitude NULLS FIRST
)
