-- uses: dim_media, dim_media_resource, dim_physical_desc, dim_manufacturer, dim_setname
-- uses: dim_creditline, dim_notes, dim_invty_desc
WITH s1 AS (SELECT main_id FROM dim_media JOIN dim_media_resource USING (main_id)),
s2 AS (SELECT main_id FROM dim_physical_desc JOIN dim_manufacturer USING (main_id)),
s3 AS (SELECT main_id FROM s2 JOIN dim_setname USING (main_id)),
s4 AS (SELECT main_id FROM s3 JOIN dim_creditline USING (main_id)),
s5 AS (SELECT main_id FROM s4 JOIN dim_notes USING (main_id)),
s6 AS (SELECT main_id FROM s5 JOIN dim_invty_desc USING (main_id)),
s7 AS (SELECT main_id FROM s6 JOIN s1 USING (main_id)),
s8 AS (SELECT main_id FROM s7 JOIN numbered_records USING (main_id))
SELECT 1 AS step, count(*) AS row_count, count(DISTINCT main_id) AS record_count FROM s1
UNION ALL SELECT 2, count(*), count(DISTINCT main_id) FROM s2
UNION ALL SELECT 3, count(*), count(DISTINCT main_id) FROM s3
UNION ALL SELECT 4, count(*), count(DISTINCT main_id) FROM s4
UNION ALL SELECT 5, count(*), count(DISTINCT main_id) FROM s5
UNION ALL SELECT 6, count(*), count(DISTINCT main_id) FROM s6
UNION ALL SELECT 7, count(*), count(DISTINCT main_id) FROM s7
UNION ALL SELECT 8, count(*), count(DISTINCT main_id) FROM s8
