-- uses: numbered_entries
SELECT
    entry_id AS obj_id, identifier, label AS object_description_type, content AS object_description
FROM numbered_entries
WHERE field = 'notes' AND identifier IS NOT NULL AND label IS NOT NULL AND content IS NOT NULL
