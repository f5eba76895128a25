-- uses: screened_rows
WITH loaded AS (
    SELECT table_name, row_id FROM screened_rows WHERE reason IS NULL
), lists(field, table_name, list_name) AS (
    VALUES ('notes', 'obj_type', 'notes'), ('name', 'history', 'names'),
        ('physicalDescription', 'physical_description', 'physical')
), children(list_name, owner, place, text) AS (
    SELECT list_name, identifier, entry_id, content
    FROM numbered_entries JOIN lists USING (field)
    JOIN loaded ON row_id = entry_id AND loaded.table_name = lists.table_name
    UNION ALL
    SELECT 'file_urls', id, resource_id, file.url
    FROM numbered_resources JOIN loaded ON row_id = resource_id AND table_name = 'media_resource'
    UNION ALL
    SELECT 'locations', id, 0, location
    FROM numbered_origins JOIN loaded ON row_id = main_id AND table_name = 'origin'
), paged AS (
    SELECT *, (row_number() OVER (PARTITION BY list_name, owner ORDER BY place, text) - 1) // 100 + 1 AS page
    FROM children
    WHERE owner IS NOT NULL
)
SELECT list_name, owner, page, list(text ORDER BY place, text) AS entries
FROM paged
GROUP BY ALL
