-- uses: dimension_rows, star_table_names
SELECT main_id, table_name AS dimension, id, unitCode AS unitcode
FROM (
    SELECT *, unnest((SELECT list(table_name) FROM star_table_names)) AS table_name
    FROM numbered_records
)
ANTI JOIN dimension_rows USING (main_id, table_name)
WHERE table_name != 'fact_artifact'
