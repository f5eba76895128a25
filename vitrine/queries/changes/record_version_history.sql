-- uses: record_versions
WITH edits AS (
    SELECT id, hash, title, lastTimeUpdated AS valid_from
    FROM record_versions
    WHERE lastTimeUpdated IS NOT NULL
    QUALIFY arrival = max(arrival) OVER (PARTITION BY id, lastTimeUpdated)
), changes AS (
    FROM edits
    WINDOW by_time AS (PARTITION BY id ORDER BY valid_from)
    QUALIFY row_number() OVER by_time = 1 OR hash IS DISTINCT FROM lag(hash) OVER by_time
)
SELECT
    id, row_number() OVER by_time AS version_no, hash, title, valid_from,
    lead(valid_from) OVER by_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW by_time AS (PARTITION BY id ORDER BY valid_from)
