-- uses: numbered_media
SELECT * EXCLUDE record_type
FROM (
    SELECT
        media_id, id, medium.type, medium.guid, medium.idsId AS idsid, medium.thumbnail,
        medium.content, record_type
    FROM numbered_media
)
WHERE COLUMNS(*) IS NOT NULL
