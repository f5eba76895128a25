-- uses: newest_versions
SELECT
    id, unitCode AS unitcode, hash, lastTimeUpdated AS lasttimeupdated, title, delivery_id,
    CASE WHEN delivery_id IS NULL THEN 'kept'
        WHEN id IN (SELECT id FROM catalog_records) THEN 'updated' ELSE 'inserted' END AS action
FROM newest_versions
