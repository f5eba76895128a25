-- uses: serving_items
SELECT identifier, media_url, id, title, width, height
FROM serving_items ANTI JOIN delete_requests USING (identifier, media_url)
