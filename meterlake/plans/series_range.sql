SELECT meter_id, datetime, consumption
FROM meter_readings
WHERE datetime >= TIMESTAMPTZ '2024-03-20 00:00:00+00' AND datetime <= TIMESTAMPTZ '2024-03-21 00:00:00+00'
ORDER BY meter_id, datetime
