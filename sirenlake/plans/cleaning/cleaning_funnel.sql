SELECT
    count(*) AS before_rows,
    count(*) FILTER (has_keys) AS after_rows,
    before_rows - after_rows AS dropped_rows,
    count(*) FILTER (has_keys AND has_timestamps) AS timestamped_rows,
    count(*) FILTER (is_clean) AS clean_rows
FROM $parsed_incidents
