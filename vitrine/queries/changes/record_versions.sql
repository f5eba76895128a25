-- Every catalogue record and distinct delivery that has an id, numbered in order of arrival.
SELECT
    *,
    row_number() OVER (
        ORDER BY delivery_id IS NOT NULL, file_key, line_no, received_at, delivery_id
    ) AS arrival
FROM (FROM catalog_records UNION ALL BY NAME SELECT DISTINCT * FROM record_deliveries)
WHERE id IS NOT NULL
