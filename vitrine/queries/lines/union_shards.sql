-- uses: classified_lines
SELECT
    row_number() OVER (ORDER BY file_key, line_no) - 1 AS row_no,
    file_key,
    value ->> 'id' AS id,
    value ->> 'docSignature' AS docsignature,
    value ->> 'version' AS version,
    if(json_type(value, 'published') = 'BOOLEAN', (value ->> 'published') = 'true', NULL)
        AS published
FROM classified_lines
WHERE json_type(value) = 'OBJECT'
