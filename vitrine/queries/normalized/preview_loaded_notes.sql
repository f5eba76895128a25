-- uses: norm_obj_type
SELECT *, count(*) OVER () AS rows_written FROM norm_obj_type ORDER BY obj_id LIMIT 1500
