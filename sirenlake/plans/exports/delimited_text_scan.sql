SELECT
    file_id,
    pieces[1] AS cad_evnt_id,
    pieces[2] AS create_date,
    pieces[3] AS incident_date,
    pieces[4] AS incident_time,
    pieces[5] AS nypd_pct_cd,
    pieces[6] AS boro_nm,
    pieces[7] AS patrl_boro_nm,
    pieces[8] AS geo_cd_x,
    pieces[9] AS geo_cd_y,
    pieces[10] AS radio_code,
    pieces[11] AS typ_desc,
    pieces[12] AS cip_jobs,
    pieces[13] AS add_ts,
    pieces[14] AS disp_ts,
    pieces[15] AS arrivd_ts,
    pieces[16] AS closng_ts,
    pieces[17] AS latitude,
    pieces[18] AS longitude
FROM (SELECT *, string_split(line_text, ',') AS pieces FROM export_lines)
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
