-- uses: delivered_items
SELECT identifier, media_url, delivery_id, received_at, id, title, width, height
FROM (
    FROM delivered_items
    QUALIFY row_number() OVER (
        PARTITION BY identifier, media_url ORDER BY received_at DESC, delivery_id DESC
    ) = 1
) put
WHERE NOT EXISTS (
    FROM delete_requests d
    WHERE d.identifier = put.identifier AND d.media_url = put.media_url
        AND d.requested_at >= put.received_at
)
