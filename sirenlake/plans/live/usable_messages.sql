WITH records AS (SELECT * FROM $stream_feed_ingest WHERE status = 'ok')
SELECT * FROM $parsed_records
