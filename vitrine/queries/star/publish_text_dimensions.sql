-- uses: long_texts
SELECT table_name, row_id, label, left(content, 250) AS content FROM long_texts
