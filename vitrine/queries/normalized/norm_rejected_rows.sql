-- uses: screened_rows
SELECT table_name, row_id, file_key, line_no, reason
FROM screened_rows JOIN numbered_records USING (main_id)
WHERE reason IS NOT NULL
