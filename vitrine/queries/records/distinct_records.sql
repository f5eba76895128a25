-- uses: numbered_records
SELECT file_key, line_no, id, hash, title, copy_count
FROM numbered_records
JOIN (
    SELECT min(main_id) AS main_id, count(*) AS copy_count
    FROM numbered_records
    GROUP BY
        id, unitCode, type, url, hash, docSignature, "timestamp", lastTimeUpdated, title, content
) USING (main_id)
