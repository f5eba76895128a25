-- uses: dim_invty_desc, dim_media
SELECT
    (3 - grouping(unitCode) - grouping(object_type) - grouping(place))::INTEGER AS level,
    unitCode AS unitcode, object_type, place,
    count(*) AS artifact_count,
    count(pictures) AS pictured_count,
    coalesce(sum(pictures), 0)::BIGINT AS media_count
FROM dim_invty_desc
JOIN numbered_records USING (main_id)
LEFT JOIN (SELECT main_id, count(*) AS pictures FROM dim_media GROUP BY main_id) USING (main_id)
GROUP BY ROLLUP (unitCode, object_type, place)
HAVING count(*) > 0
