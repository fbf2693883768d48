SELECT record_name, sensor_type, meter_id, last_seen
FROM (
    SELECT record_name, sensor_type, meter_id,
           to_timestamp(CAST(floor(epoch_us(max(datetime)) / 1000000) AS BIGINT)) AS last_seen
    FROM meter_readings GROUP BY record_name, sensor_type, meter_id
)
WHERE last_seen < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 7 DAY
ORDER BY record_name, sensor_type, meter_id
