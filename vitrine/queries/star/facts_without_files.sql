-- Each record's header with every combination of all dimensions but the files.
-- uses: dim_media, dim_physical_desc, dim_manufacturer, dim_setname, dim_creditline, dim_notes
-- uses: dim_invty_desc
SELECT
    r.id, main_id, r.url, r.hash, r.docSignature AS docsignature, r.indexed_at AS "timestamp",
    r.lastTimeUpdated::DOUBLE AS lasttimeupdated, r.title, media_id, phys_desc_id, manufacturer_id,
    setname_id, creditline_id, notes_id, invty_desc_id
FROM numbered_records r
JOIN dim_media USING (main_id)
JOIN dim_physical_desc USING (main_id)
JOIN dim_manufacturer USING (main_id)
JOIN dim_setname USING (main_id)
JOIN dim_creditline USING (main_id)
JOIN dim_notes USING (main_id)
JOIN dim_invty_desc USING (main_id)
