WITH winners AS $winning_revisions
SELECT * FROM raw_incidents ANTI JOIN winners USING (cad_evnt_id)
UNION ALL BY NAME
SELECT * FROM winners
