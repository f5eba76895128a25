-- uses: item_cells
WITH limits(part, least_allowed, most_allowed) AS (
    VALUES ('identifier', 1, 2048), ('media_url', 1, 1024), ('item', 1, 400 * 1024)
), sizes(part, place, size) AS (
    SELECT column_name, place, strlen(value) FROM item_cells
    UNION ALL
    SELECT 'item', place, sum(strlen(concat(column_name, value))) FROM item_cells GROUP BY place
)
SELECT
    l.part, least_allowed, most_allowed,
    min(size)::INTEGER AS smallest,
    max(size)::INTEGER AS largest,
    count(*) FILTER (size NOT BETWEEN least_allowed AND most_allowed) AS refused_count
FROM limits l LEFT JOIN sizes s ON s.part = l.part AND place IS NOT NULL
GROUP BY ALL
