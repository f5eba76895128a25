-- The items that each distinct delivery would give as a catalogue of its own.
WITH files AS (
    SELECT
        d.*, d.content.freetext AS texts, medium, media_place,
        unnest(medium.resources) AS file, generate_subscripts(medium.resources, 1) AS file_place
    FROM record_deliveries d,
        unnest(d.content.descriptiveNonRepeating.online_media.media)
            WITH ORDINALITY m(medium, media_place)
)
SELECT
    texts.identifier[1].content AS identifier, file.url AS media_url, id,
    replace(title, '''', '') AS title, texts.objectRights[1].content AS restriction_rights,
    file.width, file.height, lastTimeUpdated AS lasttimeupdated, delivery_id, received_at
FROM files
WHERE (identifier || id || type || medium.type || medium.guid || medium.idsId || medium.thumbnail
        || medium.content || file.label || file.url || file.width || file.height) IS NOT NULL
    AND list_count([note.label || note.content FOR note IN texts.notes]) > 0
    AND list_count([named.label || named.content FOR named IN texts.name]) > 0
QUALIFY row_number() OVER (PARTITION BY delivery_id, file.url ORDER BY media_place, file_place) = 1
