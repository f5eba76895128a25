-- uses: list_source_files
SELECT target_key, object_key AS source_key, size_bytes, md5(body) AS md5
FROM list_source_files JOIN source_objects USING (object_key)
WHERE selected
QUALIFY object_key = max(object_key) OVER (PARTITION BY target_key)
