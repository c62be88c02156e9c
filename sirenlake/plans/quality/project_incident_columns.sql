SELECT cad_evnt_id, incident_date, incident_time, boro_nm, typ_desc, latitude, longitude
FROM raw_incidents
