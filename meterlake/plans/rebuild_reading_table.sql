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
)
SELECT DISTINCT r.datetime, r.consumption, r.meter_id, CASE WHEN m.meter_id IS NULL THEN r.meter_name ELSE m.meter_name END AS meter_name, CASE WHEN m.meter_id IS NULL THEN r.sensor_type ELSE m.sensor_type END AS sensor_type, CASE WHEN m.meter_id IS NULL THEN r.unit ELSE m.unit END AS unit, CASE WHEN m.meter_id IS NULL THEN r.record_number ELSE m.record_number END AS record_number, CASE WHEN m.meter_id IS NULL THEN r.record_name ELSE m.record_name END AS record_name, CASE WHEN m.meter_id IS NULL THEN r.dwelling_type ELSE m.dwelling_type END AS dwelling_type, CASE WHEN m.meter_id IS NULL THEN r.construction_year ELSE m.construction_year END AS construction_year, CASE WHEN m.meter_id IS NULL THEN r.renovation_year ELSE m.renovation_year END AS renovation_year, CASE WHEN m.meter_id IS NULL THEN r.country ELSE m.country END AS country, CASE WHEN m.meter_id IS NULL THEN r.postal_code ELSE m.postal_code END AS postal_code, CASE WHEN m.meter_id IS NULL THEN r.floor_surface ELSE m.floor_surface END AS floor_surface, CASE WHEN m.meter_id IS NULL THEN r.household_size ELSE m.household_size END AS household_size, CASE WHEN m.meter_id IS NULL THEN r.heating_on ELSE m.heating_on END AS heating_on, CASE WHEN m.meter_id IS NULL THEN r.cooking_on ELSE m.cooking_on END AS cooking_on, CASE WHEN m.meter_id IS NULL THEN r.hot_water_on ELSE m.hot_water_on END AS hot_water_on, CASE WHEN m.meter_id IS NULL THEN r.energy_performance ELSE m.energy_performance END AS energy_performance, CASE WHEN m.meter_id IS NULL THEN r.energy_rating ELSE m.energy_rating END AS energy_rating, CASE WHEN m.meter_id IS NULL THEN r.category ELSE m.category END AS category, CASE WHEN m.meter_id IS NULL THEN r.energy_efficiency ELSE m.energy_efficiency END AS energy_efficiency, CASE WHEN m.meter_id IS NULL THEN r.auxiliary_heating_on ELSE m.auxiliary_heating_on END AS auxiliary_heating_on, CASE WHEN m.meter_id IS NULL THEN r.installations ELSE m.installations END AS installations, CASE WHEN m.meter_id IS NULL THEN r.street_address ELSE m.street_address END AS street_address, CASE WHEN m.meter_id IS NULL THEN r.email ELSE m.email END AS email, CASE WHEN m.meter_id IS NULL THEN r.business_name ELSE m.business_name END AS business_name, CASE WHEN m.meter_id IS NULL THEN r.full_name ELSE m.full_name END AS full_name, CASE WHEN m.meter_id IS NULL THEN r.multiplier ELSE m.multiplier END AS multiplier, CASE WHEN m.meter_id IS NULL THEN r.reading_type ELSE m.reading_type END AS reading_type
FROM meter_readings r LEFT JOIN meters m ON r.meter_id = m.meter_id
