-- uses: landed_records as catalog_records, dimension_rows, fact_artifact, star_table_names
WITH stored AS (
    SELECT table_name, row_id,
        if(table_name IN ('dim_notes', 'dim_physical_desc'), left(content, 250), content) AS content
    FROM dimension_rows
    UNION ALL
    SELECT 'fact_artifact', main_id, NULL FROM fact_artifact
)
SELECT
    table_name, count(row_id) AS row_count, max(row_id) AS max_key,
    coalesce(sum(length(content)), 0)::BIGINT AS content_chars
FROM star_table_names LEFT JOIN stored USING (table_name)
GROUP BY table_name
