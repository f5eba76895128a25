-- Every non-blank line of a shard, with the reason why it is no record, or null.
WITH lines AS (
    SELECT *, if(json_valid(line), line, NULL)::JSON AS value
    FROM landed_lines
    WHERE ends_with(file_key, '.txt') AND NOT regexp_full_match(line, '[ \t\r]*')
), object_lists(path) AS (
    SELECT 'content.freetext.' || unnest([
        'identifier', 'creditLine', 'dataSource', 'objectRights', 'notes', 'physicalDescription',
        'name', 'setName'
    ])
    UNION ALL
    SELECT 'content.descriptiveNonRepeating.online_media.' || unnest(['media', 'media[].resources'])
    UNION ALL
    SELECT 'content.indexedStructured.geoLocation'
), declared(path, kind) AS (
    SELECT path, 'ARRAY' FROM object_lists
    UNION ALL
    SELECT path || '[]', 'OBJECT' FROM object_lists
    UNION ALL
    SELECT 'content.indexedStructured.' || unnest(['object_type', 'place', 'usage_flag']), 'ARRAY'
    UNION ALL
    SELECT unnest([
        'content', 'content.freetext', 'content.descriptiveNonRepeating',
        'content.descriptiveNonRepeating.online_media', 'content.indexedStructured',
        'content.indexedStructured.geoLocation[].L2'
    ]), 'OBJECT'
    UNION ALL
    SELECT unnest([
        'timestamp', 'lastTimeUpdated',
        'content.descriptiveNonRepeating.online_media.media[].resources[].width',
        'content.descriptiveNonRepeating.online_media.media[].resources[].height'
    ]), 'INTEGER'
), mistyped AS (
    SELECT DISTINCT file_key, line_no, true AS is_mistyped
    FROM (SELECT file_key, line_no, type, atom, fullkey FROM lines, json_tree(lines.value))
    JOIN declared ON path = regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g')
    WHERE type != 'NULL' AND kind != if(
        type IN ('BIGINT', 'UBIGINT') AND try_cast(atom AS BIGINT) IS NOT NULL, 'INTEGER', type
    )
)
SELECT
    file_key, line_no,
    CASE WHEN value IS NULL THEN 'not_json' WHEN json_type(value) != 'OBJECT' THEN 'not_object'
        WHEN is_mistyped THEN 'wrong_type' END AS reason,
    line, value
FROM lines LEFT JOIN mistyped USING (file_key, line_no)
