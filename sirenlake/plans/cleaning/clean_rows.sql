SELECT * FROM $parsed_incidents WHERE is_clean
