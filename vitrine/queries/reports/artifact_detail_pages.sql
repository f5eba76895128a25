-- uses: screened_rows
WITH loaded AS (
    SELECT table_name, row_id FROM screened_rows WHERE reason IS NULL
), texts AS (
    SELECT
        identifier,
        list(content ORDER BY entry_id) FILTER (field = 'notes') AS notes,
        list(content ORDER BY entry_id) FILTER (field = 'physicalDescription') AS physical,
        list(content ORDER BY entry_id) FILTER (field = 'name') AS names
    FROM numbered_entries JOIN loaded ON row_id = entry_id AND table_name = CASE field
        WHEN 'notes' THEN 'obj_type' WHEN 'physicalDescription' THEN 'physical_description'
        WHEN 'name' THEN 'history' END
    GROUP BY identifier
), units AS (
    SELECT id, unitCode AS unitcode
    FROM numbered_records JOIN loaded ON row_id = main_id AND table_name = 'main_table'
), files AS (
    SELECT id, list(file.url ORDER BY resource_id) AS file_urls
    FROM numbered_resources JOIN loaded ON row_id = resource_id AND table_name = 'media_resource'
    GROUP BY id
), places AS (
    SELECT id, list(location ORDER BY location) AS locations
    FROM numbered_origins JOIN loaded ON row_id = main_id AND table_name = 'origin'
    GROUP BY id
)
SELECT
    identifier, id, credit_line, unitcode, coalesce(notes, []) AS notes,
    coalesce(physical, []) AS physical, coalesce(names, []) AS names,
    coalesce(file_urls, []) AS file_urls, coalesce(locations, []) AS locations
FROM numbered_descriptions
JOIN loaded ON row_id = main_id AND table_name = 'item_description'
LEFT JOIN texts USING (identifier)
LEFT JOIN units USING (id)
LEFT JOIN files USING (id)
LEFT JOIN places USING (id)
