-- uses: complete_entries
SELECT entry_id AS creditline_id, main_id, label, content
FROM complete_entries
WHERE field = 'creditLine'
