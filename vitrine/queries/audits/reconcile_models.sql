-- uses: norm_media_resource, fact_artifact, serving_items
WITH reached(id, model) AS (
    SELECT id, 'records' FROM numbered_records
    UNION ALL SELECT id, 'normalized'
    FROM norm_media_resource JOIN numbered_resources USING (resource_id)
    UNION ALL SELECT id, 'star' FROM dim_media_resource JOIN numbered_records USING (main_id)
    UNION ALL SELECT id, 'fact' FROM fact_artifact
    UNION ALL SELECT id, 'serving' FROM serving_items
)
SELECT
    id,
    count(*) FILTER (model = 'records') AS record_count,
    count(*) FILTER (model = 'normalized') AS normalized_files,
    count(*) FILTER (model = 'star') AS star_files,
    count(*) FILTER (model = 'fact') AS fact_rows,
    count(*) FILTER (model = 'serving') AS served_items,
    normalized_files > 0 AND fact_rows > 0 AND served_items > 0 AS in_all_models
FROM reached
WHERE id IS NOT NULL
GROUP BY id
