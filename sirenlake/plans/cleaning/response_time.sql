SELECT cad_evnt_id, disp_ts, arrivd_ts, response_time_mins
FROM $parsed_incidents
WHERE has_keys AND has_timestamps
