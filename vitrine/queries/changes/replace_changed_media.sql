-- uses: newest_versions
SELECT
    id, (place - 1)::INTEGER AS position, medium.type, medium.guid, medium.thumbnail, delivery_id
FROM newest_versions v,
    unnest(v.content.descriptiveNonRepeating.online_media.media) WITH ORDINALITY m(medium, place)
WHERE v.type IS NOT NULL AND medium.type IS NOT NULL AND medium.guid IS NOT NULL
    AND medium.idsId IS NOT NULL AND medium.thumbnail IS NOT NULL AND medium.content IS NOT NULL
