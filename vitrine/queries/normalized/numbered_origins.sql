-- The complete origins, each with its record's number.
-- uses: numbered_records
SELECT *
FROM (
    SELECT
        main_id, id,
        content.indexedStructured.geoLocation[1].L2.type AS location_type,
        content.indexedStructured.geoLocation[1].L2.content AS location
    FROM numbered_records
)
WHERE COLUMNS(*) IS NOT NULL
