-- uses: dimension_rows, star_table_names, fact_artifact
SELECT
    table_name AS dimension,
    count(row_id) AS row_count,
    count(row_id) FILTER (main_id NOT IN (SELECT main_id FROM fact_artifact)) AS unreachable_count,
    unreachable_count / nullif(row_count, 0) AS unreachable_share
FROM star_table_names LEFT JOIN dimension_rows USING (table_name)
WHERE table_name != 'fact_artifact'
GROUP BY table_name
