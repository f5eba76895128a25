-- uses: numbered_descriptions, norm_obj_type, norm_physical_description, norm_history
WITH earliest AS (
    SELECT
        r.id, r.unitCode AS unitcode, r.type AS type_x, r.url, r.hash,
        r.docSignature AS docsignature, r.lastTimeUpdated AS lasttimeupdated,
        replace(r.title, '''', '') AS title, r.identifier,
        replace(credit_line, '''', '') AS credit_line, data_source, restriction_rights
    FROM numbered_records r JOIN numbered_descriptions USING (main_id)
    QUALIFY row_number() OVER (PARTITION BY r.identifier ORDER BY main_id) = 1
), first_notes AS (
    FROM norm_obj_type QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY obj_id) = 1
)
SELECT
    e.*, obj_id, object_description_type, pd_id, description_type, history_id, h.type AS type_y,
    replace(h.description, '''', '') AS description_y
FROM earliest e
JOIN first_notes USING (identifier)
JOIN norm_physical_description USING (identifier)
JOIN norm_history h USING (identifier)
