-- Values are wrapped in lists so that null counts as a value.
SELECT
    cad_evnt_id,
    count(*) AS row_count,
    count(DISTINCT r) AS distinct_rows,
    concat_ws(',',
        if(count(DISTINCT [create_date]) > 1, 'create_date', NULL),
        if(count(DISTINCT [incident_date]) > 1, 'incident_date', NULL),
        if(count(DISTINCT [incident_time]) > 1, 'incident_time', NULL),
        if(count(DISTINCT [nypd_pct_cd]) > 1, 'nypd_pct_cd', NULL),
        if(count(DISTINCT [boro_nm]) > 1, 'boro_nm', NULL),
        if(count(DISTINCT [patrl_boro_nm]) > 1, 'patrl_boro_nm', NULL),
        if(count(DISTINCT [geo_cd_x]) > 1, 'geo_cd_x', NULL),
        if(count(DISTINCT [geo_cd_y]) > 1, 'geo_cd_y', NULL),
        if(count(DISTINCT [radio_code]) > 1, 'radio_code', NULL),
        if(count(DISTINCT [typ_desc]) > 1, 'typ_desc', NULL),
        if(count(DISTINCT [cip_jobs]) > 1, 'cip_jobs', NULL),
        if(count(DISTINCT [add_ts]) > 1, 'add_ts', NULL),
        if(count(DISTINCT [disp_ts]) > 1, 'disp_ts', NULL),
        if(count(DISTINCT [arrivd_ts]) > 1, 'arrivd_ts', NULL),
        if(count(DISTINCT [closng_ts]) > 1, 'closng_ts', NULL),
        if(count(DISTINCT [latitude]) > 1, 'latitude', NULL),
        if(count(DISTINCT [longitude]) > 1, 'longitude', NULL)
    ) AS differing_columns
FROM raw_incidents r
WHERE trim(cad_evnt_id, ' ') <> ''
GROUP BY cad_evnt_id
HAVING count(*) > 1
