SELECT record_name, sensor_type, unit, street_address, sum(consumption) AS total_consumption
FROM meter_readings
WHERE contains(lower(street_address), 'havenkaai')
  AND datetime > TIMESTAMPTZ '2024-01-01 00:00:00+00' AND datetime < TIMESTAMPTZ '2024-01-08 00:00:00+00'
GROUP BY record_name, sensor_type, unit, street_address
