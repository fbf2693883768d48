SELECT DISTINCT record_name FROM meter_readings ORDER BY record_name
