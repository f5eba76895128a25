SELECT DISTINCT
    delivery_id, (media_place - 1)::INTEGER AS media_position,
    (file_place - 1)::INTEGER AS resource_position,
    id, file.label, file.url, file.width, file.height
FROM record_deliveries d,
    unnest(d.content.descriptiveNonRepeating.online_media.media)
        WITH ORDINALITY m(medium, media_place),
    unnest(medium.resources) WITH ORDINALITY f(file, file_place)
WHERE (file.label || file.url || file.width || file.height) IS NOT NULL
