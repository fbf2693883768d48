SELECT record_name,
       string_agg(meter_id || ';' || sensor_type || '|', '' ORDER BY meter_id, sensor_type) AS sensors,
       count(*) AS meters
FROM (SELECT DISTINCT record_name, meter_id, sensor_type FROM meter_readings)
GROUP BY record_name
