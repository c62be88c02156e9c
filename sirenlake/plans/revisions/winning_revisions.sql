SELECT DISTINCT ON (cad_evnt_id) * REPLACE (make_timestamp(epoch_us(exported_at)) AS exported_at)
FROM incident_revisions
WHERE trim(cad_evnt_id, ' ') <> ''
ORDER BY exported_at DESC, revision_id DESC
