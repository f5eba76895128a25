-- uses: facts_without_files, dim_media_resource
SELECT
    id, main_id, f.url, hash, docsignature, "timestamp", lasttimeupdated, title, f.media_id,
    resources_id, phys_desc_id, manufacturer_id, setname_id, creditline_id, notes_id, invty_desc_id
FROM facts_without_files f JOIN dim_media_resource USING (main_id)
