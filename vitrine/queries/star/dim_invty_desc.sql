-- uses: numbered_records
SELECT *
FROM (
    SELECT
        main_id AS invty_desc_id, main_id, title,
        content.indexedStructured.object_type[1] AS object_type,
        content.indexedStructured.place[1] AS place,
        content.indexedStructured.usage_flag[1] AS usage_flag
    FROM numbered_records
)
WHERE COLUMNS(*) IS NOT NULL
