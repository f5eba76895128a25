-- uses: numbered_entries
SELECT
    file_key, line_no, id, field, count(*)::INTEGER AS element_count, kept,
    (count(DISTINCT content) FILTER (content IS DISTINCT FROM kept))::INTEGER AS lost_count
FROM (
    SELECT *, first_value(content) OVER (PARTITION BY main_id, field ORDER BY position) AS kept
    FROM numbered_entries
    WHERE field IN ('identifier', 'creditLine', 'dataSource', 'objectRights')
)
GROUP BY file_key, line_no, id, field, kept
HAVING count(*) > 1
