-- The rows of `records` with their text parsed. Text is valid if formatting its value restores it.
WITH attempts AS (
    SELECT *,
        list_transform([add_ts, disp_ts, arrivd_ts, closng_ts], lambda t: CASE
            WHEN strftime(try_strptime(t, '%m/%d/%Y %I:%M:%S %p'), '%m/%d/%Y %I:%M:%S %p')
                = upper(t) AND t NOT LIKE '%/0000 %'
            THEN try_strptime(t, '%m/%d/%Y %I:%M:%S %p') END) AS moments,
        try_strptime(incident_date, '%m/%d/%Y') AS some_date,
        try_strptime(incident_time, '%H:%M:%S') AS some_time
    FROM records
)
SELECT * EXCLUDE (moments, some_date, some_time),
    moments[1] AS entered_at,
    moments[2] AS dispatched_at,
    moments[3] AS arrived_at,
    moments[4] AS closed_at,
    date_diff('second', dispatched_at, arrived_at) AS seconds,
    round(seconds / 60, 2) AS response_time_mins,
    if(strftime(some_date, '%m/%d/%Y') = incident_date AND year(some_date) > 0,
        some_date::DATE, NULL) AS incident_day,
    if(strftime(some_time, '%H:%M:%S') = incident_time, hour(some_time)::INT, NULL) AS hour_of_day,
    (dayofweek(incident_day) + 1)::INT AS day_of_week,
    if(hour_of_day NOT BETWEEN 7 AND 21, 1, 0) AS is_night,
    if(isodow(incident_day) >= 6, 1, 0) AS is_weekend,
    if(seconds > 600, 1, 0) AS slow_response,
    boro_nm IS NOT NULL AND typ_desc IS NOT NULL AND incident_date IS NOT NULL AS has_keys,
    coalesce(disp_ts, '') <> '' AND coalesce(arrivd_ts, '') <> '' AS has_timestamps,
    has_keys AND coalesce(seconds BETWEEN 1 AND 7199, false) AS is_clean,
    regexp_full_match(geo_cd_x || ' ' || geo_cd_y, '[1-9][0-9]{0,6} [1-9][0-9]{0,6}') AS is_located
FROM attempts
