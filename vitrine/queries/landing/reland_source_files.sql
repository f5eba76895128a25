-- uses: land_source_files
WITH earlier AS (
    SELECT file_key AS target_key, string_agg(line || chr(10), '' ORDER BY line_no) AS text
    FROM landed_lines
    GROUP BY file_key
)
SELECT
    target_key,
    CASE WHEN text IS NULL THEN 'new' WHEN source_key IS NULL THEN 'stale'
        ELSE 'replaced' END AS status,
    coalesce(landed.size_bytes, strlen(text)) AS size_bytes,
    coalesce(landed.md5, md5(text)) AS md5
FROM earlier FULL JOIN land_source_files landed USING (target_key)
