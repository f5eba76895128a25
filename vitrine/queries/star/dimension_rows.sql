-- The key, record and text of every row of the eight dimensions.
-- uses: dim_media, dim_media_resource, dim_physical_desc, dim_manufacturer, dim_setname
-- uses: dim_creditline, dim_notes, dim_invty_desc
SELECT 'dim_media' AS table_name, media_id AS row_id, main_id, NULL AS content FROM dim_media
UNION ALL SELECT 'dim_media_resource', resources_id, main_id, NULL FROM dim_media_resource
UNION ALL SELECT 'dim_physical_desc', phys_desc_id, main_id, content FROM dim_physical_desc
UNION ALL SELECT 'dim_manufacturer', manufacturer_id, main_id, content FROM dim_manufacturer
UNION ALL SELECT 'dim_setname', setname_id, main_id, content FROM dim_setname
UNION ALL SELECT 'dim_creditline', creditline_id, main_id, content FROM dim_creditline
UNION ALL SELECT 'dim_notes', notes_id, main_id, content FROM dim_notes
UNION ALL SELECT 'dim_invty_desc', invty_desc_id, main_id, NULL FROM dim_invty_desc
