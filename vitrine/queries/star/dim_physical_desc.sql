-- uses: complete_entries
SELECT entry_id AS phys_desc_id, main_id, label, content
FROM complete_entries
WHERE field = 'physicalDescription'
