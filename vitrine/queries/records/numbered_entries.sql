-- Every labelled-list element, or the place of a missing one, numbered per list.
-- uses: numbered_records
WITH lists AS (
    UNPIVOT (SELECT main_id, [COLUMNS(* EXCLUDE main_id)] FROM (
        SELECT main_id, unnest(content.freetext) FROM numbered_records
    )) ON COLUMNS(* EXCLUDE main_id) INTO NAME field VALUE boxed
)
SELECT
    r.main_id, r.file_key, r.line_no, r.id, r.identifier, field,
    (place - 1)::INTEGER AS position, entry.label, entry.content,
    row_number() OVER (PARTITION BY field ORDER BY main_id, place) - 1 AS entry_id
FROM lists
JOIN numbered_records r USING (main_id)
LEFT JOIN unnest(boxed[1]) WITH ORDINALITY e(entry, place) ON true
