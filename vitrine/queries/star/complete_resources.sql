-- The files that have all five values, whatever their media element lacks.
-- uses: numbered_resources
SELECT *
FROM (
    SELECT
        resource_id AS resources_id, media_id, main_id, file.width::DOUBLE AS width,
        file.height::DOUBLE AS height, file.label, file.url, file.dimensions
    FROM numbered_resources
)
WHERE COLUMNS(*) IS NOT NULL
