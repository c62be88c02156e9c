WITH aware AS $csv_ingest_bronze,
blind AS (SELECT file_id, nullif(COLUMNS(* EXCLUDE (file_id)), '') FROM $delimited_text_scan),
agreeing AS (SELECT * FROM aware INTERSECT ALL SELECT * FROM blind)
SELECT
    file_id,
    (SELECT count(*) FROM aware r WHERE r.file_id = f.file_id) AS csv_rows,
    (SELECT count(*) FROM blind r WHERE r.file_id = f.file_id) AS text_rows,
    (SELECT count(*) FROM agreeing r WHERE r.file_id = f.file_id) AS agreeing_rows,
    (SELECT count(*) FROM aware r WHERE r.file_id = f.file_id AND arrivd_ts IS NULL)
        AS csv_missing_arrival,
    (SELECT count(*) FROM blind r WHERE r.file_id = f.file_id AND arrivd_ts IS NULL)
        AS text_missing_arrival
FROM (SELECT DISTINCT file_id FROM export_lines) f
