-- uses: norm_history
SELECT
    row_number() OVER (ORDER BY min(history_id)) - 1 AS position,
    type,
    min(history_id) AS first_history_id
FROM norm_history
GROUP BY type
