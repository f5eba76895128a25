-- uses: landed_records as catalog_records, numbered_records
SELECT
    file_key, line_no, id, unitCode AS unitcode, type, url, hash, docSignature AS docsignature,
    "timestamp", lastTimeUpdated AS lasttimeupdated, title, identifier,
    coalesce(len(content.freetext.notes), 0)::INTEGER AS note_count,
    coalesce(len(media), 0)::INTEGER AS media_count
FROM numbered_records
