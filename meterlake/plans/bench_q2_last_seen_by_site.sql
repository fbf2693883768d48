SELECT record_name, meter_id, sensor_type, max(datetime) AS last_seen
FROM meter_readings GROUP BY record_name, meter_id, sensor_type
ORDER BY record_name, sensor_type, meter_id
