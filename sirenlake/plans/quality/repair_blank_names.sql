WITH settled AS (
    SELECT * FROM $code_name_conflicts WHERE conflicting_rows < row_count / 2
), offers AS (
    SELECT r.*,
        if(coalesce(trim(boro_nm, ' '), '') = '', b.usual_name, NULL) AS new_borough,
        if(coalesce(trim(typ_desc, ' '), '') = '', t.usual_name, NULL) AS new_type
    FROM raw_incidents r
    LEFT JOIN settled b ON b.checked_column = 'nypd_pct_cd' AND b.code = nypd_pct_cd
    LEFT JOIN settled t ON t.checked_column = 'radio_code' AND t.code = radio_code
)
SELECT
    * EXCLUDE (new_borough, new_type)
    REPLACE (coalesce(new_borough, boro_nm) AS boro_nm, coalesce(new_type, typ_desc) AS typ_desc),
    CASE
        WHEN new_type IS NULL THEN 'boro_nm'
        WHEN new_borough IS NULL THEN 'typ_desc'
        ELSE 'boro_nm,typ_desc'
    END AS repaired_columns
FROM offers
WHERE new_borough IS NOT NULL OR new_type IS NOT NULL
