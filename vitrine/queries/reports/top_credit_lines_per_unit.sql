-- uses: dim_creditline
SELECT
    unitCode AS unitcode,
    row_number() OVER (PARTITION BY unitCode ORDER BY count(DISTINCT id) DESC, c.content)::INTEGER
        AS position,
    c.content AS credit_line,
    count(DISTINCT id) AS artifact_count
FROM dim_creditline c JOIN numbered_records USING (main_id)
WHERE id IS NOT NULL
GROUP BY unitCode, c.content
QUALIFY position <= 5
