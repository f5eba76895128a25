-- The labelled-list elements that have both a label and a content.
-- uses: numbered_entries
SELECT * FROM numbered_entries WHERE label IS NOT NULL AND content IS NOT NULL
