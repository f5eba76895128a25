-- Every cell of the serving items as text. One extra row without a place keeps all columns present.
-- uses: ordered_items
SELECT *
FROM (
    SELECT row_number() OVER (ORDER BY media_id) AS place, COLUMNS(* EXCLUDE media_id)::VARCHAR
    FROM ordered_items
    UNION ALL BY NAME
    SELECT NULL AS place
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE place)))
