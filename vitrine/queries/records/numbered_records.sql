-- Every record with its number, its time and its first identifier.
SELECT
    *,
    row_number() OVER (ORDER BY file_key, line_no) - 1 AS main_id,
    CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp("timestamp" * 1000000) END AS indexed_at,
    content.freetext.identifier[1].content AS identifier,
    content.descriptiveNonRepeating.online_media.media AS media
FROM catalog_records
