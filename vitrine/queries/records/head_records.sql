-- uses: numbered_records
SELECT main_id::INTEGER AS position, file_key, line_no, id, unitCode AS unitcode, title
FROM numbered_records
WHERE main_id < 5
