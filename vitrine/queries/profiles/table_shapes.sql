-- uses: norm_main_table, norm_item_description, norm_origin, serving_items, fact_artifact
SELECT 'norm_main_table' AS table_name, count(*) AS row_count, 8 AS column_count
FROM norm_main_table
UNION ALL SELECT 'norm_item_description', count(*), 5 FROM norm_item_description
UNION ALL SELECT 'norm_obj_type', count(*), 4 FROM norm_obj_type
UNION ALL SELECT 'norm_physical_description', count(*), 4 FROM norm_physical_description
UNION ALL SELECT 'norm_history', count(*), 4 FROM norm_history
UNION ALL SELECT 'norm_media', count(*), 7 FROM norm_media
UNION ALL SELECT 'norm_media_resource', count(*), 6 FROM norm_media_resource
UNION ALL SELECT 'norm_origin', count(*), 3 FROM norm_origin
UNION ALL SELECT 'dim_media', count(*), 6 FROM dim_media
UNION ALL SELECT 'dim_media_resource', count(*), 8 FROM dim_media_resource
UNION ALL SELECT 'dim_physical_desc', count(*), 4 FROM dim_physical_desc
UNION ALL SELECT 'dim_manufacturer', count(*), 4 FROM dim_manufacturer
UNION ALL SELECT 'dim_setname', count(*), 4 FROM dim_setname
UNION ALL SELECT 'dim_creditline', count(*), 4 FROM dim_creditline
UNION ALL SELECT 'dim_notes', count(*), 4 FROM dim_notes
UNION ALL SELECT 'dim_invty_desc', count(*), 6 FROM dim_invty_desc
UNION ALL SELECT 'fact_artifact', count(*), 16 FROM fact_artifact
UNION ALL SELECT 'serving_items', count(*), 27 FROM serving_items
