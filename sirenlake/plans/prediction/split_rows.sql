SELECT *, coalesce(regexp_matches(cad_evnt_id, '[05]\z'), false) AS is_test
FROM $clean_rows
