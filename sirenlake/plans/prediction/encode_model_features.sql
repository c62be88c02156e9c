WITH split AS $split_rows,
boroughs AS (
    SELECT boro_nm, row_number() OVER (ORDER BY count(*) DESC, boro_nm) - 1 AS place
    FROM split WHERE NOT is_test GROUP BY boro_nm
), kinds AS (
    SELECT typ_desc, row_number() OVER (ORDER BY count(*) DESC, typ_desc) - 1 AS place
    FROM split WHERE NOT is_test GROUP BY typ_desc
)
SELECT
    cad_evnt_id, is_test, boro_nm, typ_desc, hour_of_day, day_of_week, is_night, is_weekend,
    slow_response,
    coalesce(boroughs.place, (SELECT count(*) FROM boroughs))::INT AS boro_index,
    coalesce(kinds.place, (SELECT count(*) FROM kinds))::INT AS type_index
FROM split LEFT JOIN boroughs USING (boro_nm) LEFT JOIN kinds USING (typ_desc)
