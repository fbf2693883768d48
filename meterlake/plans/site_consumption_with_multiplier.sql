SELECT record_number, sensor_type, unit, CAST(datetime AS DATE) AS day,
       sum(consumption * multiplier) FILTER (WHERE multiplier <> -1) AS total_consumption,
       count(*) AS readings, count(*) FILTER (WHERE multiplier = -1) AS unscaled_readings
FROM meter_readings GROUP BY ALL
