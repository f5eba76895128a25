SELECT file_key, ends_with(file_key, '.txt') AS is_shard, count(*) AS line_count
FROM landed_lines
WHERE regexp_matches(file_key, '^.*.txt')
GROUP BY file_key
