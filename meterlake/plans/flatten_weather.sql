WITH docs AS (
    SELECT doc_id, file_name, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS readable
    FROM weather_docs
),
parts AS (
    SELECT doc_id, file_name, readable,
           CASE WHEN readable THEN json_extract(body, '$.hourly.data') END AS hours,
           CASE WHEN readable THEN json_extract(body, '$.daily.data[0]') END AS d
    FROM docs
),
hour_rows AS (
    SELECT doc_id, d, i AS hour_index, json_extract(hours, '$[' || i || ']') AS h
    FROM (SELECT doc_id, d, hours, unnest(range(CAST(json_array_length(hours) AS BIGINT))) AS i
          FROM parts WHERE readable AND json_type(hours) = 'ARRAY')
),
kept AS (
    SELECT * FROM hour_rows
    WHERE TRY_CAST(json_extract(h, '$.time') AS BIGINT) IS NOT NULL AND TRY_CAST(json_extract(h, '$.temperature') AS DOUBLE) IS NOT NULL AND TRY_CAST(json_extract(h, '$.dewPoint') AS DOUBLE) IS NOT NULL AND json_extract_string(h, '$.summary') IS NOT NULL AND TRY_CAST(json_extract(h, '$.apparentTemperature') AS DOUBLE) IS NOT NULL AND TRY_CAST(json_extract(h, '$.humidity') AS DOUBLE) IS NOT NULL AND json_extract_string(h, '$.icon') IS NOT NULL AND d IS NOT NULL AND TRY_CAST(json_extract(d, '$.temperatureMax') AS DOUBLE) IS NOT NULL AND TRY_CAST(json_extract(d, '$.apparentTemperatureMinTime') AS BIGINT) IS NOT NULL AND TRY_CAST(json_extract(d, '$.temperatureMin') AS DOUBLE) IS NOT NULL AND json_extract_string(d, '$.summary') IS NOT NULL AND TRY_CAST(json_extract(d, '$.dewPoint') AS DOUBLE) IS NOT NULL AND TRY_CAST(json_extract(d, '$.apparentTemperatureMax') AS DOUBLE) IS NOT NULL AND TRY_CAST(json_extract(d, '$.temperatureMaxTime') AS BIGINT) IS NOT NULL AND TRY_CAST(json_extract(d, '$.windBearing') AS INTEGER) IS NOT NULL AND TRY_CAST(json_extract(d, '$.moonPhase') AS DOUBLE) IS NOT NULL AND TRY_CAST(json_extract(d, '$.sunsetTime') AS BIGINT) IS NOT NULL AND TRY_CAST(json_extract(d, '$.apparentTemperatureMin') AS DOUBLE) IS NOT NULL AND json_extract_string(d, '$.icon') IS NOT NULL AND TRY_CAST(json_extract(d, '$.apparentTemperatureMaxTime') AS BIGINT) IS NOT NULL AND TRY_CAST(json_extract(d, '$.humidity') AS DOUBLE) IS NOT NULL AND TRY_CAST(json_extract(d, '$.time') AS BIGINT) IS NOT NULL AND TRY_CAST(json_extract(d, '$.sunriseTime') AS BIGINT) IS NOT NULL AND TRY_CAST(json_extract(d, '$.temperatureMinTime') AS BIGINT) IS NOT NULL
)
SELECT doc_id AS doc_id, CAST(hour_index AS INTEGER) AS hour_index, strftime(timezone('Europe/Brussels', to_timestamp(TRY_CAST(json_extract(h, '$.time') AS BIGINT))), '%Y-%m-%d %H:%M:%S') AS hourly_timestamp, (((TRY_CAST(json_extract(h, '$.temperature') AS DOUBLE)) - 32) * 5.0) / 9.0 AS hourly_temperature, TRY_CAST(json_extract(h, '$.dewPoint') AS DOUBLE) AS hourly_dew_point, json_extract_string(h, '$.summary') AS hourly_summary, (((TRY_CAST(json_extract(h, '$.apparentTemperature') AS DOUBLE)) - 32) * 5.0) / 9.0 AS hourly_apparent_temperature, coalesce(TRY_CAST(json_extract(h, '$.pressure') AS DOUBLE), -1.0) AS hourly_pressure, coalesce(TRY_CAST(json_extract(h, '$.windSpeed') AS DOUBLE), -1.0) AS hourly_wind_speed, coalesce(TRY_CAST(json_extract(h, '$.windBearing') AS INTEGER), -1) AS hourly_wind_bearing, TRY_CAST(json_extract(h, '$.humidity') AS DOUBLE) AS hourly_humidity, json_extract_string(h, '$.icon') AS hourly_icon, (((TRY_CAST(json_extract(d, '$.temperatureMax') AS DOUBLE)) - 32) * 5.0) / 9.0 AS daily_temperature_max, TRY_CAST(json_extract(d, '$.apparentTemperatureMinTime') AS BIGINT) AS daily_apparent_temperature_min_time, (((TRY_CAST(json_extract(d, '$.temperatureMin') AS DOUBLE)) - 32) * 5.0) / 9.0 AS daily_temperature_min, json_extract_string(d, '$.summary') AS daily_summary, TRY_CAST(json_extract(d, '$.dewPoint') AS DOUBLE) AS daily_dew_point, (((TRY_CAST(json_extract(d, '$.apparentTemperatureMax') AS DOUBLE)) - 32) * 5.0) / 9.0 AS daily_apparent_temperature_max, TRY_CAST(json_extract(d, '$.temperatureMaxTime') AS BIGINT) AS daily_temperature_max_time, TRY_CAST(json_extract(d, '$.windBearing') AS INTEGER) AS daily_wind_bearing, TRY_CAST(json_extract(d, '$.moonPhase') AS DOUBLE) AS daily_moon_phase, TRY_CAST(json_extract(d, '$.sunsetTime') AS BIGINT) AS daily_sunset_time, coalesce(TRY_CAST(json_extract(d, '$.pressure') AS DOUBLE), -1.0) AS daily_pressure, (((TRY_CAST(json_extract(d, '$.apparentTemperatureMin') AS DOUBLE)) - 32) * 5.0) / 9.0 AS daily_apparent_temperature_min, json_extract_string(d, '$.icon') AS daily_icon, TRY_CAST(json_extract(d, '$.apparentTemperatureMaxTime') AS BIGINT) AS daily_apparent_temperature_max_time, TRY_CAST(json_extract(d, '$.humidity') AS DOUBLE) AS daily_humidity, coalesce(TRY_CAST(json_extract(d, '$.windSpeed') AS DOUBLE), -1.0) AS daily_wind_speed, strftime(timezone('Europe/Brussels', to_timestamp(TRY_CAST(json_extract(d, '$.time') AS BIGINT))), '%Y-%m-%d %H:%M:%S') AS daily_date, TRY_CAST(json_extract(d, '$.sunriseTime') AS BIGINT) AS daily_sunrise_time, TRY_CAST(json_extract(d, '$.temperatureMinTime') AS BIGINT) AS daily_temperature_min_time
FROM kept
