WITH records AS $csv_ingest_bronze
SELECT
    file_id,
    count(*) AS records,
    count(*) FILTER (is_clean) AS clean_rows,
    count(*) FILTER (is_clean AND seconds > 600) AS slow_rows
FROM $parsed_records
GROUP BY ALL
