-- uses: serving_items
SELECT
    request_id, r.identifier, i.media_url IS NOT NULL AS found,
    i.media_url, title, thumbnail, width, height
FROM (SELECT DISTINCT * FROM lookup_requests) r
LEFT JOIN serving_items i
    ON i.identifier = r.identifier AND i.media_url = coalesce(r.media_url, i.media_url)
