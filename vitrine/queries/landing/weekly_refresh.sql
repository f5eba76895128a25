-- uses: freshly_landed_lines as landed_lines, load_normalized, load_star, load_serving
SELECT 'landing' AS stage, 'files' AS name, count(*) AS row_count FROM land_source_files
UNION ALL SELECT 'landing', 'records', count(*) - count(reason) FROM classified_lines
UNION ALL SELECT 'landing', 'bad_lines', count(reason) FROM classified_lines
UNION ALL SELECT 'normalized', table_name, rows_loaded FROM load_normalized
UNION ALL SELECT 'star', table_name, row_count FROM load_star
UNION ALL SELECT 'serving', 'serving_items', count(*) FROM load_serving
