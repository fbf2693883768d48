WITH meter_split AS (
    SELECT line_no, CASE WHEN regexp_replace(line, ';+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ';+$', ''), ';') END AS f FROM meter_lines
),
numbered AS (
    SELECT f, row_number() OVER (ORDER BY line_no) - 1 AS k
    FROM meter_split WHERE len(f) = 28 AND f[1] <> 'MeterId'
),
picked AS (SELECT f FROM numbered WHERE k % 3 = 0 AND k < 30)
SELECT DISTINCT f[1] AS meter_id, TIMESTAMPTZ '2024-01-01 00:00:00+00' + INTERVAL 499 SECOND AS last_seen
FROM picked ORDER BY meter_id
