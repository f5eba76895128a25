-- uses: numbered_entries
SELECT entry_id AS pd_id, identifier, label AS description_type, content AS description
FROM numbered_entries
WHERE field = 'physicalDescription'
