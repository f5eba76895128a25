-- uses: numbered_records
SELECT
    id, unitCode AS unitcode, type, url, hash, docSignature AS docsignature,
    indexed_at AS "timestamp", lastTimeUpdated AS lasttimeupdated
FROM numbered_records
