-- uses: norm_media, norm_media_resource
SELECT
    row_number() OVER (ORDER BY resource_id) - 1 AS media_id, m.media_id AS resources_id,
    id, thumbnail, idsid, guid, content, label, url AS media_url, width, height
FROM norm_media m JOIN norm_media_resource USING (media_id)
