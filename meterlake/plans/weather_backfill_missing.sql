WITH plan AS (
    SELECT site, CAST(d AS DATE) AS day,
           CAST(epoch(timezone('Europe/Brussels', d)) AS BIGINT) AS epoch_s,
           concat_ws(',', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR),
                     CAST(CAST(epoch(timezone('Europe/Brussels', d)) AS BIGINT) AS VARCHAR)) AS request_key
    FROM (SELECT DISTINCT site, latitude, longitude FROM site_locations
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL) s,
         range(TIMESTAMP '2023-07-01 00:00:00', TIMESTAMP '2024-04-01 00:00:00', INTERVAL 1 DAY) AS g(d)
),
archived AS (
    SELECT archive_key, doc_id, body,
           CASE WHEN regexp_matches(archive_key, '^(.*)-([0-9]{8})')
                THEN regexp_extract(archive_key, '^(.*)-([0-9]{8})', 1) END AS site,
           CAST(try_strptime(regexp_extract(archive_key, '^(.*)-([0-9]{8})', 2), '%Y%m%d') AS DATE) AS day
    FROM (
        SELECT split_part(file_name, '_', 3) AS archive_key, doc_id, body
        FROM weather_docs
        WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
          AND len(string_split(file_name, '_')) >= 3
        QUALIFY row_number() OVER (PARTITION BY split_part(file_name, '_', 3) ORDER BY doc_id DESC) = 1
    )
)
SELECT p.site, p.day, p.epoch_s, p.request_key FROM plan p
WHERE NOT EXISTS (SELECT 1 FROM archived a WHERE a.site = p.site AND a.day = p.day)
