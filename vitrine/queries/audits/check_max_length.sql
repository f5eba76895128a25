-- uses: long_texts
SELECT
    table_name, row_id, main_id, length(content)::INTEGER AS char_count,
    strlen(content)::INTEGER AS byte_count, char_count > 10000 AS over_in_chars
FROM long_texts
WHERE byte_count > 10000
