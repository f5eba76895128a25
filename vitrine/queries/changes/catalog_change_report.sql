-- uses: record_versions
WITH newest AS (
    SELECT
        id, delivery_id, lastTimeUpdated AS edited, hash, title,
        list_distinct(flatten([
            [file.url FOR file IN medium.resources]
            FOR medium IN content.descriptiveNonRepeating.online_media.media
        ])) AS urls
    FROM record_versions
    QUALIFY row_number() OVER (
        PARTITION BY id, delivery_id IS NULL ORDER BY lastTimeUpdated DESC NULLS LAST, arrival DESC
    ) = 1
), pairs AS (
    SELECT sent, held, coalesce(len(list_intersect(sent.urls, held.urls)), 0) AS common
    FROM (FROM newest WHERE delivery_id IS NOT NULL) sent
    LEFT JOIN (FROM newest WHERE delivery_id IS NULL) held ON held.id = sent.id
)
SELECT
    sent.id, sent.delivery_id,
    CASE WHEN held.id IS NULL THEN 'new'
        WHEN sent.edited < held.edited OR (sent.edited IS NULL AND held.edited IS NOT NULL)
            THEN 'stale'
        WHEN sent.hash IS NOT DISTINCT FROM held.hash THEN 'same' ELSE 'changed' END AS status,
    sent.title IS DISTINCT FROM held.title AS title_changed,
    (coalesce(len(sent.urls), 0) - common)::INTEGER AS urls_added,
    (coalesce(len(held.urls), 0) - common)::INTEGER AS urls_removed
FROM pairs
