-- uses: landed_records
SELECT
    file_key, count(*) - count(reason) AS record_count, count(reason) AS bad_count,
    max(lastTimeUpdated) AS last_updated
FROM classified_lines LEFT JOIN landed_records USING (file_key, line_no)
GROUP BY file_key
