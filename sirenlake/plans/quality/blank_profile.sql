SELECT sum(regexp_full_match(concat(COLUMNS(*), ''), ' *')::INT)::BIGINT
FROM raw_incidents
