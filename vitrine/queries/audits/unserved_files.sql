-- uses: norm_media, norm_media_resource, serving_descriptions
WITH places AS (
    SELECT resource_id, file_key, line_no, id,
        (resource_id - min(resource_id) OVER (PARTITION BY main_id))::INTEGER AS file_position
    FROM numbered_resources
), faults AS (
    SELECT *,
        CASE WHEN media_id NOT IN (SELECT media_id FROM norm_media) THEN 'incomplete'
            WHEN id NOT IN (SELECT id FROM serving_descriptions WHERE id IS NOT NULL)
            THEN 'undescribed' END AS fault
    FROM norm_media_resource JOIN places USING (resource_id)
)
SELECT file_key, line_no, file_position, id, url, coalesce(fault,
    CASE WHEN resource_id > min(resource_id) OVER (PARTITION BY url, fault) THEN 'url_taken' END
) AS reason
FROM faults
QUALIFY reason IS NOT NULL
