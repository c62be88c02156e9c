WITH winners AS (
    SELECT * EXCLUDE (revision_id, exported_at) FROM $winning_revisions
), old_cells AS (
    SELECT cad_evnt_id, column_name, if(trim(t, ' ') <> '', t, NULL) AS old_text
    FROM raw_incidents UNPIVOT INCLUDE NULLS (t FOR column_name IN (COLUMNS(* EXCLUDE cad_evnt_id)))
), new_cells AS (
    SELECT cad_evnt_id, column_name, if(trim(t, ' ') <> '', t, NULL) AS new_text
    FROM winners UNPIVOT INCLUDE NULLS (t FOR column_name IN (COLUMNS(* EXCLUDE cad_evnt_id)))
)
SELECT
    column_name,
    count(*) AS replaced_rows,
    count(new_text) FILTER (old_text IS NULL) AS filled_in,
    count(old_text) FILTER (new_text IS NULL) AS withdrawn,
    count(*) FILTER (old_text <> new_text) AS corrected
FROM old_cells JOIN new_cells USING (cad_evnt_id, column_name)
GROUP BY column_name
