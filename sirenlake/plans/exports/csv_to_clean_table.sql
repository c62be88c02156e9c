WITH records AS $csv_ingest_bronze
SELECT * FROM $cleaned_records
