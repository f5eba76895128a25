-- uses: numbered_entries
SELECT file_key, line_no, id, field, position, label, content FROM numbered_entries
