-- Every media element, or the place of a missing one, with its number.
-- uses: numbered_records
SELECT
    main_id, file_key, line_no, id, type AS record_type, identifier, medium,
    (place - 1)::INTEGER AS media_position,
    row_number() OVER (ORDER BY main_id, place) - 1 AS media_id
FROM numbered_records
LEFT JOIN unnest(media) WITH ORDINALITY m(medium, place) ON true
