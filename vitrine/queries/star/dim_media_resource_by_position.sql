-- uses: complete_resources, dim_media
SELECT
    r.resources_id, m.media_id, m.main_id, r.width, r.height, r.label, r.url, r.dimensions,
    r.media_id = m.media_id AS own_parent
FROM complete_resources r JOIN dim_media m ON m.media_id = r.resources_id
