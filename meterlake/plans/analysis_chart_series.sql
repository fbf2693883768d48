SELECT meter_id, datetime, CAST(floor(epoch_us(datetime) / 1000000) AS BIGINT) AS epoch_s, consumption
FROM meter_readings
WHERE datetime >= TIMESTAMPTZ '2024-03-25 00:00:00+00' - INTERVAL 7 DAY
ORDER BY meter_id, datetime
