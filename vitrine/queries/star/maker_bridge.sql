-- uses: dim_manufacturer
WITH makers AS (
    SELECT content, row_number() OVER (ORDER BY min(manufacturer_id)) - 1 AS maker_key
    FROM dim_manufacturer
    GROUP BY content
)
SELECT
    main_id, maker_key, content AS maker, count(*)::INTEGER AS mention_count,
    1 / count(*) OVER (PARTITION BY main_id) AS weight
FROM dim_manufacturer JOIN makers USING (content)
GROUP BY main_id, maker_key, content
