-- uses: numbered_records, numbered_entries
WITH side_by_side AS (
    SELECT
        entry_id AS row_no,
        any_value(content) FILTER (field = 'identifier') AS identifier,
        any_value(content) FILTER (field = 'creditLine') AS credit_line,
        any_value(content) FILTER (field = 'dataSource') AS data_source,
        any_value(content) FILTER (field = 'objectRights') AS restriction_rights,
        count(*) FILTER (main_id = entry_id) = 4 AS own_values
    FROM numbered_entries
    WHERE field IN ('identifier', 'creditLine', 'dataSource', 'objectRights')
    GROUP BY entry_id
)
SELECT
    row_no, s.identifier, r.id, coalesce(credit_line, ' ') AS credit_line, data_source,
    restriction_rights, own_values
FROM side_by_side s LEFT JOIN numbered_records r ON main_id = row_no
