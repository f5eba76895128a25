-- uses: dim_physical_desc
SELECT
    file_key, line_no, id,
    arg_min(p.content, phys_desc_id) FILTER (label = 'Materials') AS materials,
    arg_min(p.content, phys_desc_id) FILTER (label = 'Size') AS size,
    arg_min(p.content, phys_desc_id) FILTER (label = 'Weight') AS weight,
    (count(label) - count(DISTINCT label) FILTER (label IN ('Materials', 'Size', 'Weight')))::INT
        AS other_count
FROM numbered_records LEFT JOIN dim_physical_desc p USING (main_id)
GROUP BY file_key, line_no, id
