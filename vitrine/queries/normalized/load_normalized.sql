-- uses: landed_records as catalog_records, screened_rows
SELECT
    table_name,
    count(row_id) AS rows_built,
    count(reason) AS rows_rejected,
    count(row_id) - count(reason) AS rows_loaded
FROM unnest([
    'main_table', 'item_description', 'obj_type', 'physical_description', 'history', 'media',
    'media_resource', 'origin'
]) t(table_name)
LEFT JOIN screened_rows USING (table_name)
GROUP BY table_name
