-- uses: landed_records as catalog_records, dimension_rows, fact_artifact, star_table_names
WITH judged AS (
    SELECT table_name, main_id,
        table_name IN ('dim_notes', 'dim_physical_desc') AND strlen(content) > 10000 AS rejected
    FROM dimension_rows
    UNION ALL
    SELECT 'fact_artifact', f.main_id, greatest(strlen(n.content), strlen(p.content)) > 10000
    FROM fact_artifact f
    JOIN dim_notes n USING (notes_id)
    JOIN dim_physical_desc p USING (phys_desc_id)
)
SELECT
    table_name,
    count(*) FILTER (rejected) AS rows_rejected,
    count(*) FILTER (NOT rejected) AS rows_loaded,
    count(DISTINCT main_id) FILTER (NOT rejected) AS record_count
FROM star_table_names LEFT JOIN judged USING (table_name)
GROUP BY table_name
