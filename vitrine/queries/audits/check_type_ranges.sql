-- uses: numbered_resources
SELECT
    file_key, line_no, 'width' AS column_name, media_position, resource_position,
    file.width AS value
FROM numbered_resources WHERE file.width NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT file_key, line_no, 'height', media_position, resource_position, file.height
FROM numbered_resources WHERE file.height NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT file_key, line_no, 'timestamp', NULL, NULL, "timestamp"
FROM numbered_records WHERE "timestamp" IS NOT NULL AND indexed_at IS NULL
