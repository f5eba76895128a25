-- Every line that earlier runs landed, and whether its file arrives again.
-- uses: land_source_files
SELECT *, file_key IN (SELECT target_key FROM land_source_files) AS arrives FROM landed_lines
