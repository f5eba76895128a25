-- uses: classified_lines
SELECT file_key, line_no, reason, line FROM classified_lines WHERE reason IS NOT NULL
