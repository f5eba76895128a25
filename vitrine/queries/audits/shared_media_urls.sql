-- uses: numbered_resources
SELECT
    file.url AS media_url, count(DISTINCT id) AS id_count, count(*) AS resource_count,
    arg_min(id, main_id) AS first_id
FROM numbered_resources
WHERE file.url IS NOT NULL AND id IS NOT NULL
GROUP BY file.url
HAVING id_count > 1
