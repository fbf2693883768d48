WITH meter_split AS (
    SELECT line_no, published_at, line, CASE WHEN regexp_replace(line, ';+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ';+$', ''), ';') END AS f
    FROM meter_lines
),
meter_valid AS (
    SELECT * FROM meter_split WHERE len(f) = 28 AND f[1] <> 'MeterId'
),
meter_first AS (
    SELECT min(line_no) AS line_no FROM meter_valid GROUP BY f[1]
),
meters AS (
    SELECT v.line_no, v.published_at,
           v.f[1] AS meter_id,
           v.f[2] AS meter_name,
           v.f[3] AS sensor_type,
           v.f[4] AS unit,
           v.f[5] AS record_number,
           v.f[6] AS record_name,
           v.f[7] AS dwelling_type,
           v.f[8] AS construction_year,
           v.f[9] AS renovation_year,
           v.f[10] AS country,
           CASE WHEN regexp_full_match(v.f[11], '[+-]?[0-9]+') THEN TRY_CAST(v.f[11] AS INTEGER) END AS postal_code,
           coalesce(CASE WHEN regexp_full_match(v.f[12], '[+-]?[0-9]+') THEN TRY_CAST(v.f[12] AS INTEGER) END, -1) AS floor_surface,
           coalesce(CASE WHEN regexp_full_match(v.f[13], '[+-]?[0-9]+') THEN TRY_CAST(v.f[13] AS INTEGER) END, -1) AS household_size,
           v.f[14] AS heating_on,
           v.f[15] AS cooking_on,
           v.f[16] AS hot_water_on,
           coalesce(CASE WHEN regexp_full_match(v.f[17], '[+-]?[0-9]+') THEN TRY_CAST(v.f[17] AS INTEGER) END, -1) AS energy_performance,
           coalesce(CASE WHEN regexp_full_match(v.f[18], '[+-]?[0-9]+') THEN TRY_CAST(v.f[18] AS INTEGER) END, -1) AS energy_rating,
           v.f[19] AS category,
           v.f[20] AS energy_efficiency,
           v.f[21] AS auxiliary_heating_on,
           v.f[22] AS installations,
           v.f[23] AS street_address,
           v.f[24] AS email,
           v.f[25] AS business_name,
           v.f[26] AS full_name,
           coalesce(CASE WHEN regexp_full_match(v.f[27], '[+-]?[0-9]+') THEN TRY_CAST(v.f[27] AS INTEGER) END, -1) AS multiplier,
           v.f[28] AS reading_type
    FROM meter_valid v JOIN meter_first USING (line_no)
),
once AS (
    SELECT meter_id, datetime, min(consumption) AS used FROM meter_readings GROUP BY ALL
),
compared AS (
    SELECT m.meter_id, category, sensor_type, unit,
           sum(used) * any_value(multiplier) / count(DISTINCT CAST(datetime AS DATE)) / any_value(floor_surface) AS daily_per_m2
    FROM once JOIN meters m USING (meter_id)
    WHERE multiplier <> -1 AND floor_surface > 0 AND category <> ''
    GROUP BY ALL
)
SELECT meter_id, category, sensor_type, unit, daily_per_m2,
       count(*) OVER peers AS group_size, median(daily_per_m2) OVER peers AS group_median,
       rank() OVER (PARTITION BY category, sensor_type, unit ORDER BY daily_per_m2) AS rank
FROM compared WINDOW peers AS (PARTITION BY category, sensor_type, unit)
