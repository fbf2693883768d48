SELECT DISTINCT record_name, meter_id, sensor_type FROM meter_readings
