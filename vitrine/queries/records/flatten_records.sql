SELECT
    file_key, line_no, id, title,
    content.freetext.name AS content_freetext_name,
    content.freetext.notes AS content_freetext_notes,
    content.indexedStructured.object_type AS content_indexedstructured_object_type,
    content.indexedStructured.place AS content_indexedstructured_place,
    content.indexedStructured.usage_flag AS content_indexedstructured_usage_flag
FROM catalog_records
