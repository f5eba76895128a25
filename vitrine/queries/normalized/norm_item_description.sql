-- uses: numbered_descriptions
SELECT * EXCLUDE main_id FROM numbered_descriptions
