SELECT cad_evnt_id, incident_date, incident_time, hour_of_day, day_of_week, is_night, is_weekend
FROM $parsed_incidents
