-- uses: earlier_files, freshly_landed_lines
SELECT file_key, line_no, line FROM earlier_files WHERE NOT arrives
UNION ALL FROM freshly_landed_lines
