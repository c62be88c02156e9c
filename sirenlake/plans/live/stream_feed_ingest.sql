WITH messages AS (
    SELECT DISTINCT
        msg_id,
        make_timestamp(epoch_us(received_at)) AS received_at,
        if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL) AS body
    FROM incident_feed
)
SELECT
    msg_id,
    received_at,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN trim(body ->> 'cad_evnt_id', ' ') <> '' THEN 'ok'
        ELSE 'no_id'
    END AS status,
    body ->> 'cad_evnt_id' AS cad_evnt_id,
    body ->> 'create_date' AS create_date,
    body ->> 'incident_date' AS incident_date,
    body ->> 'incident_time' AS incident_time,
    body ->> 'nypd_pct_cd' AS nypd_pct_cd,
    body ->> 'boro_nm' AS boro_nm,
    body ->> 'patrl_boro_nm' AS patrl_boro_nm,
    body ->> 'geo_cd_x' AS geo_cd_x,
    body ->> 'geo_cd_y' AS geo_cd_y,
    body ->> 'radio_code' AS radio_code,
    body ->> 'typ_desc' AS typ_desc,
    body ->> 'cip_jobs' AS cip_jobs,
    body ->> 'add_ts' AS add_ts,
    body ->> 'disp_ts' AS disp_ts,
    body ->> 'arrivd_ts' AS arrivd_ts,
    body ->> 'closng_ts' AS closng_ts,
    body ->> 'latitude' AS latitude,
    body ->> 'longitude' AS longitude
FROM messages
