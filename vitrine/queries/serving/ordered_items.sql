-- The serving items, each with the number of the file that it kept.
-- uses: serving_media, serving_descriptions
SELECT
    identifier, media_url, id, thumbnail, idsid, guid, content, label, width, height,
    d.* EXCLUDE (id, identifier), media_id
FROM serving_media JOIN serving_descriptions d USING (id)
QUALIFY row_number() OVER (PARTITION BY media_url ORDER BY media_id, pd_id, history_id) = 1
