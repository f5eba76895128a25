-- uses: numbered_descriptions, numbered_entries
WITH cells(table_name, main_id, position, column_name, is_null) AS (
    UNPIVOT (
        SELECT
            'main_table' AS table_name, main_id, 0 AS position, id IS NULL AS id,
            unitCode IS NULL AS unitcode, type IS NULL AS type, url IS NULL AS url,
            hash IS NULL AS hash, docSignature IS NULL AS docsignature,
            indexed_at IS NULL AS "timestamp", lastTimeUpdated IS NULL AS lasttimeupdated
        FROM numbered_records
        UNION ALL BY NAME
        SELECT
            'item_description' AS table_name, main_id, 0 AS position,
            identifier IS NULL AS identifier, data_source IS NULL AS data_source,
            restriction_rights IS NULL AS restriction_rights
        FROM numbered_descriptions
        UNION ALL BY NAME
        SELECT
            'physical_description' AS table_name, main_id, coalesce(position, 0) AS position,
            label IS NULL AS description_type, content IS NULL AS description
        FROM numbered_entries WHERE field = 'physicalDescription'
    ) ON COLUMNS(* EXCLUDE (table_name, main_id, position))
)
SELECT table_name, column_name, file_key, line_no, position
FROM cells JOIN numbered_records USING (main_id)
WHERE is_null
