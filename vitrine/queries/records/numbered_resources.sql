-- Every file, or the place of a missing one, with its number.
-- uses: numbered_media
SELECT
    m.*, file,
    (place - 1)::INTEGER AS resource_position,
    row_number() OVER (ORDER BY media_id, place) - 1 AS resource_id
FROM numbered_media m
LEFT JOIN unnest(medium.resources) WITH ORDINALITY f(file, place) ON true
