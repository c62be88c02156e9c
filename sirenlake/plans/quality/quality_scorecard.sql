-- Without rows, the four counts are null.
SELECT
    count(*) AS total_rows,
    nullif(total_rows, 0) - count(nullif(boro_nm, '')) AS null_borough,
    nullif(total_rows, 0) - count(nullif(typ_desc, '')) AS null_type,
    nullif(total_rows, 0) - count(nullif(arrivd_ts, '')) AS null_arrival,
    nullif(total_rows, 0) - count(nullif(disp_ts, '')) AS null_dispatch
FROM raw_incidents
