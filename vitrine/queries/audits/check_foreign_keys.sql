-- uses: norm_media, norm_media_resource
SELECT resource_id, r.media_id, r.url, file_key, line_no, n.id
FROM norm_media_resource r JOIN numbered_resources n USING (resource_id)
WHERE r.media_id NOT IN (SELECT media_id FROM norm_media)
