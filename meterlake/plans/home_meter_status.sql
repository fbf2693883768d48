SELECT record_name, sensor_type, meter_id, last_seen, last_seen_s,
       CAST(floor((epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - last_seen_s) / 86400) AS BIGINT) AS age_days,
       floor((epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00') - last_seen_s) / 86400) >= 7 AS is_stale,
       replace(sensor_type, ' ', '') AS type_slug
FROM (
    SELECT record_name, sensor_type, meter_id, max(datetime) AS last_seen,
           CAST(floor(epoch_us(max(datetime)) / 1000000) AS BIGINT) AS last_seen_s
    FROM meter_readings GROUP BY record_name, sensor_type, meter_id
)
ORDER BY record_name, sensor_type, meter_id
