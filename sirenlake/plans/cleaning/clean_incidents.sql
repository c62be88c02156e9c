WITH records AS (SELECT * FROM raw_incidents)
SELECT * FROM $cleaned_records
