-- The rows of the two dimensions whose texts can be long.
-- uses: dim_notes, dim_physical_desc
SELECT 'dim_notes' AS table_name, notes_id AS row_id, main_id, label, content FROM dim_notes
UNION ALL
SELECT 'dim_physical_desc', * FROM dim_physical_desc
