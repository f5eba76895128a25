SELECT
    object_key,
    string_split(object_key, '/')[-2] AS folder,
    string_split(object_key, '/')[-1] AS name,
    octet_length(body) AS size_bytes,
    folder = 'tech' AND name NOT IN ('index.txt', '') AS selected,
    if(selected, 'metadata/' || name, NULL) AS target_key
FROM source_objects
WHERE starts_with(object_key, 'metadata/catalog/tech')
