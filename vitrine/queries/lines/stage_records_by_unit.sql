-- uses: read_record_lines
SELECT
    unitcode, count(*) AS record_count, count(DISTINCT file_key) AS file_count,
    sum(media_count)::BIGINT AS media_count, max(lasttimeupdated) AS last_updated
FROM read_record_lines
GROUP BY unitcode
