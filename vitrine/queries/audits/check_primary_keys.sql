-- uses: numbered_resources
WITH keys(key_name, value_1, value_2, has_null) AS (
    SELECT 'serving_key', identifier, file.url, identifier IS NULL OR file.url IS NULL
    FROM numbered_resources WHERE file IS NOT NULL
    UNION ALL SELECT 'main_table', id, NULL, id IS NULL FROM numbered_records
    UNION ALL SELECT 'item_description', identifier, NULL, identifier IS NULL FROM numbered_records
)
SELECT key_name, value_1, value_2, if(has_null, 'null', 'repeat') AS problem, count(*) AS row_count
FROM keys
GROUP BY key_name, value_1, value_2, has_null
HAVING has_null OR count(*) > 1
