-- uses: serving_media, serving_descriptions
WITH descriptions AS (
    SELECT
        row_number() OVER (ORDER BY earliest, pd_id, history_id) - 1 AS item_id, d.* EXCLUDE id
    FROM serving_descriptions d
    JOIN (SELECT identifier, min(main_id) AS earliest FROM numbered_records GROUP BY identifier)
        USING (identifier)
), side_by_side AS (
    FROM (SELECT media_id AS item_id, * FROM serving_media) FULL JOIN descriptions USING (item_id)
)
SELECT item_id, coalesce(COLUMNS(* EXCLUDE item_id)::VARCHAR, '') FROM side_by_side
