-- uses: complete_entries
SELECT entry_id AS notes_id, main_id, label, content
FROM complete_entries
WHERE field = 'notes'
