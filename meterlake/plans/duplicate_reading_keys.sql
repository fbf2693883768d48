SELECT datetime, meter_id, count(*) AS row_count, count(DISTINCT consumption) AS distinct_values,
       min(consumption) AS min_consumption, max(consumption) AS max_consumption
FROM meter_readings GROUP BY datetime, meter_id HAVING count(*) > 1
