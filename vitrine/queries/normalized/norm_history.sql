-- uses: numbered_entries
SELECT entry_id AS history_id, identifier, label AS type, content AS description
FROM numbered_entries
WHERE field = 'name' AND identifier IS NOT NULL AND label IS NOT NULL AND content IS NOT NULL
