-- uses: numbered_media
WITH RECURSIVE ties(main_id, kind, value) AS (
    SELECT main_id, 'id', id FROM numbered_records
    UNION SELECT main_id, 'identifier', identifier FROM numbered_records
    UNION SELECT main_id, 'guid', medium.guid FROM numbered_media
), stars AS (
    SELECT main_id AS a, min(main_id) OVER (PARTITION BY kind, value) AS b
    FROM ties
    WHERE value != ''
), links AS (
    SELECT a, b FROM stars UNION SELECT b, a FROM stars
), reach(main_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, origin FROM reach JOIN links ON a = main_id
)
SELECT
    main_id, id, coalesce(min(origin), main_id) AS group_id,
    count(*) OVER (PARTITION BY coalesce(min(origin), main_id)) AS group_size
FROM numbered_records LEFT JOIN reach USING (main_id)
GROUP BY main_id, id
