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
),
per_doc AS (
    SELECT p.doc_id, p.file_name, p.readable, p.hours, p.d,
           CASE WHEN json_type(p.hours) = 'ARRAY' THEN CAST(json_array_length(p.hours) AS INTEGER) ELSE 0 END AS hours_n,
           coalesce(p.d IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.temperatureMax') AS DOUBLE) IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.apparentTemperatureMinTime') AS BIGINT) IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.temperatureMin') AS DOUBLE) IS NOT NULL AND json_extract_string(p.d, '$.summary') IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.dewPoint') AS DOUBLE) IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.apparentTemperatureMax') AS DOUBLE) IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.temperatureMaxTime') AS BIGINT) IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.windBearing') AS INTEGER) IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.moonPhase') AS DOUBLE) IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.sunsetTime') AS BIGINT) IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.apparentTemperatureMin') AS DOUBLE) IS NOT NULL AND json_extract_string(p.d, '$.icon') IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.apparentTemperatureMaxTime') AS BIGINT) IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.humidity') AS DOUBLE) IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.time') AS BIGINT) IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.sunriseTime') AS BIGINT) IS NOT NULL AND TRY_CAST(json_extract(p.d, '$.temperatureMinTime') AS BIGINT) IS NOT NULL, false) AS daily_ok,
           CAST((SELECT count(*) FROM kept k WHERE k.doc_id = p.doc_id) AS INTEGER) AS kept
    FROM parts p
)
SELECT doc_id, file_name,
       CASE WHEN NOT readable THEN 'not_json'
            WHEN hours_n = 0 THEN 'no_hourly'
            WHEN NOT daily_ok THEN 'no_daily'
            ELSE 'incomplete_hours' END AS reason,
       hours_n AS hours, kept
FROM per_doc WHERE kept = 0 OR kept < hours_n
