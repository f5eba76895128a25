-- The lines of the files that landing copies. One that isn't UTF-8 stands as text that isn't JSON.
-- uses: land_source_files
SELECT target_key AS file_key, line_no, coalesce(try(decode(unhex(bytes))), 'not UTF-8') AS line
FROM (
    SELECT target_key, unnest(lines) AS bytes, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT target_key, regexp_extract_all(hex(body) || '0A', '((?:..)*?)0A', 1) AS lines
        FROM land_source_files JOIN source_objects ON object_key = source_key
    )
)
