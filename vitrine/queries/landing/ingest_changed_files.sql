-- uses: synced_lines as landed_lines, read_record_lines
SELECT read_record_lines.*,
    CASE arrives WHEN true THEN 'replaced' WHEN false THEN 'stale' ELSE 'new' END AS file_status
FROM read_record_lines
LEFT JOIN (SELECT DISTINCT file_key, arrives FROM earlier_files) USING (file_key)
