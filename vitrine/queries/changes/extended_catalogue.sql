-- The catalogue, followed by the deliveries that are the newest version of their id.
-- uses: newest_versions
FROM main.catalog_records
UNION ALL BY NAME
SELECT * REPLACE (
    (SELECT concat(max(file_key), '+') FROM main.catalog_records) AS file_key, arrival AS line_no)
FROM newest_versions
WHERE delivery_id IS NOT NULL
