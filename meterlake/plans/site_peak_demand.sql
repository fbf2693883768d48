WITH once AS (
    SELECT record_number, meter_id, datetime,
           min(consumption * multiplier / CASE WHEN unit = 'wh' THEN 1000 ELSE 1 END) AS kwh
    FROM meter_readings
    WHERE sensor_type = 'electricity' AND unit IN ('kwh', 'wh') AND multiplier <> -1
    GROUP BY ALL
),
quarters AS (
    SELECT record_number, time_bucket(INTERVAL 15 MINUTE, datetime) AS start, round(sum(kwh), 9) AS kwh
    FROM once GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(date_trunc('month', start) AS DATE) AS month,
           row_number() OVER (PARTITION BY record_number, date_trunc('month', start) ORDER BY kwh DESC, start) AS place
    FROM quarters
)
SELECT record_number, month, 4 * kwh AS peak_kw, start AS peak_start FROM ranked WHERE place = 1
