-- The good landed lines as typed records.
-- uses: classified_lines
SELECT file_key, line_no, unnest(from_json(value, replace('{
    "id": "TEXT", "unitCode": "TEXT", "type": "TEXT", "url": "TEXT", "hash": "TEXT",
    "docSignature": "TEXT", "timestamp": "BIGINT", "lastTimeUpdated": "BIGINT", "title": "TEXT",
    "content": {
        "freetext": {
            "identifier": LABELLED, "creditLine": LABELLED, "dataSource": LABELLED,
            "objectRights": LABELLED, "notes": LABELLED, "physicalDescription": LABELLED,
            "name": LABELLED, "setName": LABELLED
        },
        "descriptiveNonRepeating": {"online_media": {"media": [{
            "type": "TEXT", "guid": "TEXT", "idsId": "TEXT", "thumbnail": "TEXT", "content": "TEXT",
            "resources": [{
                "label": "TEXT", "url": "TEXT", "width": "BIGINT", "height": "BIGINT",
                "dimensions": "TEXT"
            }]
        }]}},
        "indexedStructured": {
            "geoLocation": [{"L2": {"type": "TEXT", "content": "TEXT"}}],
            "object_type": ["TEXT"], "place": ["TEXT"], "usage_flag": ["TEXT"]
        }
    }
}', 'LABELLED', '[{"label": "TEXT", "content": "TEXT"}]')))
FROM classified_lines
WHERE reason IS NULL
