-- uses: item_cells
SELECT
    column_name,
    count(DISTINCT value) AS distinct_count,
    count(DISTINCT value) FILTER (place <= 4) AS distinct_in_first
FROM item_cells
GROUP BY column_name
