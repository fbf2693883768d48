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
reading_split AS (
    SELECT line_id, path, line, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM reading_lines
),
reading_parsed AS (
    SELECT *, CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?( UTC)?') THEN timezone('UTC', TRY_CAST(regexp_replace(f[1], ' UTC$', '') AS TIMESTAMP)) END AS ts, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DOUBLE) END AS val
    FROM reading_split
),
reading_checked AS (
    SELECT *,
           CASE WHEN len(f) <> 3 THEN 'field_count'
                WHEN list_contains(f, '') THEN 'empty_field'
                WHEN list_contains(f, 'MeterId') OR list_contains(f, 'consumption') THEN 'header'
                WHEN ts IS NULL THEN 'bad_timestamp'
                WHEN val IS NULL THEN 'bad_consumption' END AS pre_reason
    FROM reading_parsed
),
reading_routed AS (
    SELECT c.line_id, c.path, c.line, c.ts AS datetime, c.val AS consumption, c.f[3] AS meter_id,
           m.meter_name, m.sensor_type, m.unit, m.record_number, m.record_name, m.dwelling_type, m.construction_year, m.renovation_year, m.country, m.postal_code, m.floor_surface, m.household_size, m.heating_on, m.cooking_on, m.hot_water_on, m.energy_performance, m.energy_rating, m.category, m.energy_efficiency, m.auxiliary_heating_on, m.installations, m.street_address, m.email, m.business_name, m.full_name, m.multiplier, m.reading_type,
           CASE WHEN c.pre_reason IS NOT NULL THEN c.pre_reason
                WHEN m.meter_id IS NULL THEN 'unknown_meter' END AS reason
    FROM reading_checked c
    LEFT JOIN meters m ON c.pre_reason IS NULL AND m.meter_id = c.f[3]
),
accepted AS (
    SELECT line_id, datetime, consumption, meter_id, meter_name, sensor_type, unit, record_number, record_name, dwelling_type, construction_year, renovation_year, country, postal_code, floor_surface, household_size, heating_on, cooking_on, hot_water_on, energy_performance, energy_rating, category, energy_efficiency, auxiliary_heating_on, installations, street_address, email, business_name, full_name, multiplier, reading_type
    FROM reading_routed WHERE reason IS NULL
),
firsts AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY datetime, meter_id ORDER BY line_id) = 1
)
SELECT f.* FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM meter_readings r WHERE r.datetime = f.datetime AND r.meter_id = f.meter_id)
