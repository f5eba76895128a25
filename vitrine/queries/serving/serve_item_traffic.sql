-- uses: serving_items, delivered_items
WITH changes AS (
    SELECT identifier, media_url, id, title, width, height, false AS deleted FROM serving_items
    UNION ALL BY NAME
    SELECT *, false AS deleted FROM delivered_items
    UNION ALL BY NAME
    SELECT identifier, media_url, requested_at AS received_at, true AS deleted FROM delete_requests
), requests AS (
    SELECT DISTINCT * FROM lookup_requests
), last_changes AS (
    SELECT request_id, c.*
    FROM requests r JOIN changes c ON c.identifier = r.identifier
    WHERE coalesce(c.media_url = r.media_url, true) AND coalesce(received_at <= requested_at, true)
    QUALIFY row_number() OVER (
        PARTITION BY request_id, c.media_url
        ORDER BY received_at DESC NULLS LAST, deleted DESC, delivery_id DESC
    ) = 1
)
SELECT request_id, requests.identifier, deleted IS NOT NULL AS found, item.media_url, id, title,
    width, height, delivery_id
FROM requests LEFT JOIN (FROM last_changes WHERE NOT deleted) item USING (request_id)
