-- uses: extended_catalogue as catalog_records, dimension_rows, fact_artifact
SELECT table_name, main_id, delivery_id, count(*) AS row_count, min(row_id) AS min_key,
    max(row_id) AS max_key
FROM (
    SELECT table_name, main_id, row_id FROM dimension_rows
    UNION ALL SELECT 'fact_artifact', main_id, resources_id FROM fact_artifact
)
JOIN numbered_records USING (main_id)
WHERE delivery_id IS NOT NULL OR id IS NULL
    OR id NOT IN (SELECT id FROM newest_versions WHERE delivery_id IS NOT NULL)
GROUP BY ALL
