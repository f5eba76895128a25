-- uses: norm_origin, norm_item_description, norm_media
SELECT
    location, restriction_rights,
    count(DISTINCT id) AS artifact_count,
    count(DISTINCT guid) AS media_count
FROM (SELECT DISTINCT id, location FROM norm_origin)
JOIN (SELECT DISTINCT id, restriction_rights FROM norm_item_description) USING (id)
LEFT JOIN norm_media USING (id)
GROUP BY location, restriction_rights
