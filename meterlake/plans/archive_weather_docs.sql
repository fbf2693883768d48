WITH archived AS (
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
SELECT archive_key, doc_id, site, day, body FROM archived
