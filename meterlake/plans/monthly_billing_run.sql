WITH once AS (
    SELECT record_number, sensor_type, meter_id, unit, datetime,
           min(consumption * multiplier) AS value, min(consumption * multiplier) <> max(consumption * multiplier) AS disputed
    FROM meter_readings WHERE multiplier <> -1 AND datetime < TIMESTAMP '2024-04-01'
    GROUP BY ALL
),
months AS (
    SELECT record_number, sensor_type, meter_id, unit, CAST(date_trunc('month', datetime) AS DATE) AS month,
           sum(value) AS measured, count(DISTINCT CAST(datetime AS DATE)) AS days_read, count_if(disputed) AS disputed
    FROM once GROUP BY ALL
),
accounts AS (
    SELECT record_number, sensor_type, meter_id, unit, CAST(min(datetime) AS DATE) AS first FROM once GROUP BY ALL
),
every AS (
    SELECT record_number, sensor_type, meter_id, unit, first, CAST(g.month AS DATE) AS month
    FROM accounts, generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH) AS g(month)
    WHERE g.month >= date_trunc('month', first)
),
filled AS (
    SELECT record_number, sensor_type, meter_id, unit, month, coalesce(measured, 0) AS measured,
           coalesce(days_read, 0) AS days_read, coalesce(disputed, 0) AS disputed,
           date_diff('day', greatest(month, first), CAST(month + INTERVAL 1 MONTH AS DATE)) - coalesce(days_read, 0) AS days_missing
    FROM every LEFT JOIN months USING (record_number, sensor_type, meter_id, unit, month)
)
SELECT record_number, sensor_type, meter_id, unit, month, measured, days_read, days_missing,
       CASE WHEN days_read > 0 THEN days_missing * measured / days_read END AS estimated,
       measured + CASE WHEN days_read > 0 THEN days_missing * measured / days_read END AS billed, disputed
FROM filled
