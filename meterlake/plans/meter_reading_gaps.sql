SELECT meter_id, gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_s
FROM (
    SELECT meter_id, lag(datetime) OVER (PARTITION BY meter_id ORDER BY datetime) AS gap_start,
           datetime AS gap_end
    FROM (SELECT DISTINCT meter_id, datetime FROM meter_readings WHERE datetime IS NOT NULL)
)
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
