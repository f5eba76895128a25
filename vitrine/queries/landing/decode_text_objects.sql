SELECT
    object_key,
    try(decode(body)) IS NOT NULL AS valid_utf8,
    length(try(decode(body))) AS char_count,
    ends_with(hex(body), '0A') AS ends_with_newline,
    len(list_filter(regexp_extract_all(hex(body), '..'), lambda byte: byte = '0A'))
        + if(octet_length(body) > 0 AND NOT ends_with_newline, 1, 0) AS line_count
FROM source_objects
