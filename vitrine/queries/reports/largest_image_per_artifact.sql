-- uses: norm_media, norm_media_resource
SELECT
    id, resource_id, label, url, width, height, thumbnail,
    count(*) OVER (PARTITION BY id) AS file_count
FROM norm_media_resource JOIN norm_media USING (media_id)
WHERE width > 0 AND height > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY width::HUGEINT * height DESC, resource_id) = 1
