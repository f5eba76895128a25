-- uses: classified_lines
SELECT
    replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
    CASE WHEN node.type = 'VARCHAR' THEN 'string'
        WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(node.type) END AS kind,
    count(*) AS value_count,
    count(DISTINCT (file_key, line_no)) AS line_count,
    count(DISTINCT file_key) AS file_count
FROM classified_lines, json_tree(classified_lines.value) node
WHERE json_type(classified_lines.value) = 'OBJECT' AND node.fullkey != '$'
GROUP BY 1, 2
