-- uses: complete_entries
SELECT entry_id AS setname_id, main_id, label, content
FROM complete_entries
WHERE field = 'setName'
