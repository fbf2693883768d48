WITH fact_split AS (
    SELECT line_id, path, line, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM fact_lines
    WHERE split_part(line, ',', 1) <> 'Datetime'
),
typed AS (
    SELECT line_id, f, CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?( UTC)?') THEN timezone('UTC', TRY_CAST(regexp_replace(f[1], ' UTC$', '') AS TIMESTAMP)) END AS datetime, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DOUBLE) END AS consumption, f[3] AS meter_id
    FROM fact_split WHERE path GLOB 'bench/narrow_*'
)
SELECT line_id, datetime, consumption, meter_id FROM typed
WHERE len(f) = 3 AND datetime IS NOT NULL AND consumption IS NOT NULL
