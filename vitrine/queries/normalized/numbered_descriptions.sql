-- The item descriptions, each with its record's number.
-- uses: numbered_records
SELECT
    main_id, identifier, id,
    coalesce(content.freetext.creditLine[1].content, ' ') AS credit_line,
    content.freetext.dataSource[1].content AS data_source,
    content.freetext.objectRights[1].content AS restriction_rights
FROM numbered_records
