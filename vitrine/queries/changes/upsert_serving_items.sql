-- uses: serving_items, delivered_items
SELECT
    identifier, media_url, id, title, restriction_rights, width, height, lasttimeupdated,
    delivery_id
FROM (FROM serving_items UNION ALL BY NAME FROM delivered_items)
QUALIFY row_number() OVER (
    PARTITION BY identifier, media_url
    ORDER BY lasttimeupdated DESC NULLS LAST, received_at DESC NULLS LAST, delivery_id DESC
) = 1
