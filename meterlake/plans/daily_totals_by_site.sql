SELECT record_number, sensor_type, unit, CAST(timezone('UTC', datetime) AS DATE) AS day,
       sum(consumption) AS total_consumption, count(*) AS readings, count(DISTINCT meter_id) AS meters
FROM meter_readings GROUP BY ALL
