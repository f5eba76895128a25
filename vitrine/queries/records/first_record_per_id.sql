-- uses: numbered_records
SELECT
    id, file_key, line_no, unitCode AS unitcode, hash, lastTimeUpdated AS lasttimeupdated, title,
    coalesce(len(media), 0)::INTEGER AS media_count
FROM numbered_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY main_id) = 1
