-- uses: fact_artifact
SELECT
    row_number() OVER (ORDER BY count(*) DESC, main_id)::INTEGER AS position,
    main_id, id,
    count(DISTINCT media_id) AS media_rows,
    count(DISTINCT resources_id) AS resource_rows,
    count(*) AS fact_rows,
    count(*) / sum(count(*)) OVER () AS share
FROM fact_artifact
GROUP BY main_id, id
ORDER BY position
LIMIT 100
