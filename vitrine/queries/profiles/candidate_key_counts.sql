WITH counts(column_name, row_count, filled_count, distinct_count) AS (
    SELECT 'id', count(*), count(id), count(DISTINCT id) FROM catalog_records
    UNION ALL
    SELECT 'hash', count(*), count(hash), count(DISTINCT hash) FROM catalog_records
    UNION ALL
    SELECT 'docsignature', count(*), count(docSignature), count(DISTINCT docSignature)
    FROM catalog_records
)
SELECT *, distinct_count = row_count AS is_key FROM counts
