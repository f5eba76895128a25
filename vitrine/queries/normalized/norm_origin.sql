-- uses: numbered_origins
SELECT id, location_type, location FROM numbered_origins
