-- uses: ordered_items
SELECT * EXCLUDE media_id FROM ordered_items
