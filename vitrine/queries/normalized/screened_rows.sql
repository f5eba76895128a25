-- Every row of the eight tables, with the reason for rejecting it, or null.
-- uses: numbered_descriptions, numbered_origins, norm_obj_type, norm_physical_description
-- uses: norm_history, norm_media, norm_media_resource
WITH header_faults AS (
    SELECT main_id, id,
        CASE WHEN id IS NULL OR unitCode IS NULL OR type IS NULL OR url IS NULL OR hash IS NULL
            OR docSignature IS NULL OR indexed_at IS NULL OR lastTimeUpdated IS NULL
            THEN 'null' END AS fault
    FROM numbered_records
), headers AS (
    SELECT main_id, id, coalesce(fault,
        CASE WHEN main_id > min(main_id) OVER (PARTITION BY id, fault) THEN 'repeat' END) AS reason
    FROM header_faults
), ids AS (
    SELECT id FROM headers WHERE reason IS NULL
), item_faults AS (
    SELECT main_id, identifier,
        CASE WHEN identifier IS NULL OR data_source IS NULL OR restriction_rights IS NULL
            THEN 'null'
            WHEN id IS NOT NULL AND id NOT IN (FROM ids) THEN 'orphan' END AS fault
    FROM numbered_descriptions
), items AS (
    SELECT main_id, identifier, coalesce(fault,
        CASE WHEN main_id > min(main_id) OVER (PARTITION BY identifier, fault) THEN 'repeat' END
    ) AS reason
    FROM item_faults
), identifiers AS (
    SELECT identifier FROM items WHERE reason IS NULL
), texts(table_name, field, entry_id, identifier, label, content) AS (
    SELECT 'obj_type', 'notes', * FROM norm_obj_type
    UNION ALL SELECT 'physical_description', 'physicalDescription', * FROM norm_physical_description
    UNION ALL SELECT 'history', 'name', * FROM norm_history
), pictures AS (
    SELECT media_id, main_id, CASE WHEN m.id NOT IN (FROM ids) THEN 'orphan' END AS reason
    FROM norm_media m JOIN numbered_media USING (media_id)
)
SELECT 'main_table' AS table_name, main_id AS row_id, main_id, reason FROM headers
UNION ALL
SELECT 'item_description', main_id, main_id, reason FROM items
UNION ALL
SELECT 'origin', main_id, main_id, CASE WHEN id NOT IN (FROM ids) THEN 'orphan' END
FROM numbered_origins
UNION ALL
SELECT table_name, entry_id, main_id,
    CASE WHEN t.label IS NULL OR t.content IS NULL THEN 'null'
        WHEN t.identifier IS NOT NULL AND t.identifier NOT IN (FROM identifiers) THEN 'orphan' END
FROM texts t JOIN numbered_entries USING (field, entry_id)
UNION ALL
SELECT 'media', media_id, main_id, reason FROM pictures
UNION ALL
SELECT 'media_resource', resource_id, main_id,
    CASE WHEN least(width, height) < -2147483648 OR greatest(width, height) > 2147483647
        THEN 'range'
        WHEN r.media_id NOT IN (SELECT media_id FROM pictures WHERE reason IS NULL)
        THEN 'orphan' END
FROM norm_media_resource r JOIN numbered_resources USING (resource_id)
