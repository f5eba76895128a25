-- uses: complete_entries
SELECT entry_id AS manufacturer_id, main_id, label, content
FROM complete_entries
WHERE field = 'name'
