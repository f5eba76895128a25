-- uses: dim_setname, dim_media_resource
SELECT
    set_name,
    count(DISTINCT s.main_id) AS artifact_count,
    count(DISTINCT r.main_id) AS imaged_count,
    imaged_count / artifact_count AS coverage,
    count(resources_id) AS file_count,
    avg(width * height / 1e6) FILTER (width > 0 AND height > 0) AS mean_megapixels
FROM (SELECT DISTINCT content AS set_name, main_id FROM dim_setname) s
LEFT JOIN dim_media_resource r ON r.main_id = s.main_id
GROUP BY set_name
