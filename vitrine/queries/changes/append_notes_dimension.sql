-- uses: dim_notes
WITH firsts AS (
    FROM record_deliveries ANTI JOIN catalog_records USING (id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, delivery_id) = 1
), new_notes AS (
    SELECT
        (SELECT count(*) FROM numbered_entries WHERE field = 'notes')
            + row_number() OVER (ORDER BY received_at, delivery_id, place) - 1 AS notes_id,
        (SELECT count(*) FROM catalog_records)
            + dense_rank() OVER (ORDER BY received_at, delivery_id) - 1 AS main_id,
        note.label, note.content
    FROM firsts
    LEFT JOIN unnest(firsts.content.freetext.notes) WITH ORDINALITY n(note, place) ON true
)
SELECT *, false AS appended FROM dim_notes
UNION ALL
SELECT *, true FROM new_notes WHERE label IS NOT NULL AND content IS NOT NULL
