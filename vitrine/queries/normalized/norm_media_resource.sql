-- uses: numbered_resources
SELECT *
FROM (
    SELECT resource_id, media_id, file.label, file.width, file.height, file.url
    FROM numbered_resources
)
WHERE COLUMNS(*) IS NOT NULL
