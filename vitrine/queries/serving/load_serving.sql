-- uses: landed_records as catalog_records, serving_items
SELECT * FROM serving_items
