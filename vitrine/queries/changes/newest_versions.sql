-- Each id's version with the latest edit; of equals, the last to arrive.
-- uses: record_versions
SELECT *
FROM record_versions
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY lastTimeUpdated DESC NULLS LAST, arrival DESC
) = 1
