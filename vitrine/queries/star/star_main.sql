-- uses: numbered_records
SELECT
    main_id, file_key, line_no, id, title,
    content.freetext IS NOT NULL AS has_freetext,
    content.descriptiveNonRepeating IS NOT NULL AS has_descriptive,
    content.indexedStructured IS NOT NULL AS has_indexed
FROM numbered_records
