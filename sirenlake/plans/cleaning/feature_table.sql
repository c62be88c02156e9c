SELECT
    boro_nm, typ_desc, hour_of_day, day_of_week, is_night, is_weekend,
    response_time_mins, slow_response
FROM $clean_rows
