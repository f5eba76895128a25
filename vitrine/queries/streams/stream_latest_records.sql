SELECT
    id, delivery_id, lastTimeUpdated AS lasttimeupdated, hash, title,
    content.freetext.identifier[1].content AS identifier
FROM record_deliveries
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY lastTimeUpdated DESC NULLS LAST, received_at DESC, delivery_id DESC
) = 1
