-- uses: item_cells
SELECT
    column_name,
    if(column_name IN ('width', 'height', 'lasttimeupdated', 'obj_id', 'pd_id', 'history_id'),
        'bigint', 'string') AS data_type,
    count(place) AS row_count,
    count(place) - count(value) AS null_count
FROM item_cells
GROUP BY column_name
