-- uses: numbered_media
SELECT *
FROM (
    SELECT media_id, main_id, medium.thumbnail, medium.idsId AS idsid, medium.guid, medium.type
    FROM numbered_media
)
WHERE COLUMNS(*) IS NOT NULL
