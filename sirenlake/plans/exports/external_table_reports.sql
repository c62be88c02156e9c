-- The five reports on raw incidents, with the quote-blind rows standing in for that table.
WITH raw_incidents AS $delimited_text_scan
SELECT 'borough' AS report, boro_nm AS group_key, 'total_incidents' AS measure,
    total_incidents AS amount
FROM $incidents_by_borough
UNION ALL
SELECT 'top_types', typ_desc, 'frequency', frequency FROM $top_incident_types
UNION ALL
SELECT 'hour', hour_of_day, 'incidents', incidents FROM $incidents_by_hour_prefix
UNION ALL
SELECT 'quality', 'all', measure, amount
FROM $quality_scorecard UNPIVOT INCLUDE NULLS (
    amount FOR measure IN (total_rows, null_borough, null_type, null_arrival, null_dispatch)
)
UNION ALL
SELECT 'arrival', boro_nm, measure, amount
FROM $arrival_coverage_by_borough UNPIVOT (
    amount FOR measure IN (total_incidents, has_arrival, missing_arrival)
)
