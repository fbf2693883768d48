WITH plan AS (
    SELECT site, CAST(d AS DATE) AS day,
           CAST(epoch(timezone('Europe/Brussels', d)) AS BIGINT) AS epoch_s,
           concat_ws(',', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR),
                     CAST(CAST(epoch(timezone('Europe/Brussels', d)) AS BIGINT) AS VARCHAR)) AS request_key
    FROM (SELECT DISTINCT site, latitude, longitude FROM site_locations
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL) s,
         range(TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-04-01 00:00:00', INTERVAL 1 DAY) AS g(d)
)
SELECT site, day, epoch_s, request_key FROM plan
