WITH fact_split AS (
    SELECT line_id, path, line, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM fact_lines
    WHERE split_part(line, ',', 1) <> 'Datetime'
),
typed AS (
    SELECT line_id, f, CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?( UTC)?') THEN timezone('UTC', TRY_CAST(regexp_replace(f[1], ' UTC$', '') AS TIMESTAMP)) END AS datetime, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DOUBLE) END AS consumption,
           f[3] AS meter_id,
           f[4] AS meter_name,
           f[5] AS sensor_type,
           f[6] AS unit,
           f[7] AS record_number,
           f[8] AS record_name,
           f[9] AS dwelling_type,
           f[10] AS construction_year,
           f[11] AS renovation_year,
           f[12] AS country,
           CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END AS postal_code,
           coalesce(CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+') THEN TRY_CAST(f[14] AS INTEGER) END, -1) AS floor_surface,
           coalesce(CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END, -1) AS household_size,
           f[16] AS heating_on,
           f[17] AS cooking_on,
           f[18] AS hot_water_on,
           coalesce(CASE WHEN regexp_full_match(f[19], '[+-]?[0-9]+') THEN TRY_CAST(f[19] AS INTEGER) END, -1) AS energy_performance,
           coalesce(CASE WHEN regexp_full_match(f[20], '[+-]?[0-9]+') THEN TRY_CAST(f[20] AS INTEGER) END, -1) AS energy_rating,
           f[21] AS category,
           f[22] AS energy_efficiency,
           f[23] AS auxiliary_heating_on,
           f[24] AS installations,
           f[25] AS street_address,
           f[26] AS email,
           f[27] AS business_name,
           f[28] AS full_name,
           coalesce(CASE WHEN regexp_full_match(f[29], '[+-]?[0-9]+') THEN TRY_CAST(f[29] AS INTEGER) END, -1) AS multiplier,
           f[30] AS reading_type
    FROM fact_split WHERE path GLOB 'bench/wide_*'
),
wide_rows AS (
    SELECT line_id, datetime, consumption, meter_id, meter_name, sensor_type, unit, record_number, record_name, dwelling_type, construction_year, renovation_year, country, postal_code, floor_surface, household_size, heating_on, cooking_on, hot_water_on, energy_performance, energy_rating, category, energy_efficiency, auxiliary_heating_on, installations, street_address, email, business_name, full_name, multiplier, reading_type FROM typed
    WHERE len(f) >= 30 AND datetime IS NOT NULL AND consumption IS NOT NULL
),
trimmed AS (SELECT line_id, datetime, consumption, regexp_replace(meter_id, '\s+$', '') AS meter_id, regexp_replace(meter_name, '\s+$', '') AS meter_name, regexp_replace(sensor_type, '\s+$', '') AS sensor_type, regexp_replace(unit, '\s+$', '') AS unit, regexp_replace(record_number, '\s+$', '') AS record_number, regexp_replace(record_name, '\s+$', '') AS record_name, regexp_replace(dwelling_type, '\s+$', '') AS dwelling_type, regexp_replace(construction_year, '\s+$', '') AS construction_year, regexp_replace(renovation_year, '\s+$', '') AS renovation_year, regexp_replace(country, '\s+$', '') AS country, postal_code, floor_surface, household_size, regexp_replace(heating_on, '\s+$', '') AS heating_on, regexp_replace(cooking_on, '\s+$', '') AS cooking_on, regexp_replace(hot_water_on, '\s+$', '') AS hot_water_on, energy_performance, energy_rating, regexp_replace(category, '\s+$', '') AS category, regexp_replace(energy_efficiency, '\s+$', '') AS energy_efficiency, regexp_replace(auxiliary_heating_on, '\s+$', '') AS auxiliary_heating_on, regexp_replace(installations, '\s+$', '') AS installations, regexp_replace(street_address, '\s+$', '') AS street_address, regexp_replace(email, '\s+$', '') AS email, regexp_replace(business_name, '\s+$', '') AS business_name, regexp_replace(full_name, '\s+$', '') AS full_name, multiplier, regexp_replace(reading_type, '\s+$', '') AS reading_type FROM wide_rows),
firsts AS (
    SELECT * FROM trimmed
    QUALIFY row_number() OVER (PARTITION BY datetime, meter_id ORDER BY line_id) = 1
)
SELECT f.* FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM meter_readings r WHERE r.datetime = f.datetime AND r.meter_id = f.meter_id)
