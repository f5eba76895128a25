-- uses: fact_artifact
SELECT
    m.content AS maker, i.object_type, count(*) AS fact_rows,
    count(DISTINCT f.main_id) AS artifact_count, count(DISTINCT f.media_id) AS media_count
FROM fact_artifact f
JOIN dim_manufacturer m USING (manufacturer_id)
JOIN dim_invty_desc i USING (invty_desc_id)
GROUP BY m.content, i.object_type
