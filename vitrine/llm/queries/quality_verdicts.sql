WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, text AS given, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM words
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeated_windows AS (
    SELECT row_no, place FROM windows QUALIFY count(run) OVER (PARTITION BY row_no, run) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated_windows, range(3) AS steps(step)
    GROUP BY row_no
), lines AS MATERIALIZED (
    SELECT *, regexp_replace(plain, '[0-9]+', '0', 'g') AS line
    FROM (
        SELECT row_no, source, md5(text) AS text,
            trim(regexp_replace(lower(unnest(lines)), '[\x20\x09-\x0D]+', ' ', 'g')) AS plain
        FROM docs)
), hosts AS (
    SELECT source, count(*) AS texts FROM (SELECT DISTINCT source, given FROM docs) GROUP BY source
), sizes AS (
    SELECT DISTINCT text, sum(length(line)) AS chars FROM lines GROUP BY row_no, text
), holders AS MATERIALIZED (
    SELECT source, line, text, count(*) OVER (PARTITION BY source, line) AS holders,
        first_value(text) OVER w AS longest, chars >= 0.5 * first_value(chars) OVER w AS is_long
    FROM (SELECT DISTINCT source, line, text FROM lines) JOIN sizes USING (text)
    WINDOW w AS (PARTITION BY source, line ORDER BY chars DESC, text DESC)
    QUALIFY holders > 5
), word_pairs AS MATERIALIZED (
    SELECT text, plain,
        unnest(list_transform(words, lambda word, place: concat_ws(' ', word, words[place + 1]))) AS pair
    FROM (SELECT DISTINCT text, plain, string_split(plain, ' ') AS words FROM lines SEMI JOIN holders USING (text))
), unlike AS (
    SELECT own.text, longest
    FROM (SELECT DISTINCT text, longest FROM holders WHERE is_long) compared
    JOIN word_pairs own ON own.text = compared.text
    ANTI JOIN lines ON lines.text = longest AND lines.plain = own.plain
    LEFT JOIN (SELECT DISTINCT text, pair FROM word_pairs) known ON known.text = longest AND known.pair = own.pair
    GROUP BY own.text, longest
    HAVING count(DISTINCT known.pair) < 0.5 * count(DISTINCT own.pair)
), boilerplate AS (
    SELECT holders.source, line
    FROM holders JOIN hosts ON holders.source IS NOT DISTINCT FROM hosts.source
    LEFT JOIN unlike ON unlike.text = holders.text AND unlike.longest = holders.longest
    WHERE (length(line) > 10 OR holders.holders > 0.001 * texts) AND (NOT is_long OR unlike.text IS NOT NULL)
    GROUP BY holders.source, line
    HAVING count(*) + 1 > 5 OR 2 * count(*) >= max(holders.holders)
), judged_lines AS (
    SELECT row_no, length(lines.line) AS chars, boilerplate.line IS NOT NULL AS removed
    FROM lines LEFT JOIN boilerplate
        ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.line = boilerplate.line
), removals AS (
    SELECT row_no, count(*) FILTER (removed) AS n_removed_lines,
        1 - sum(chars) FILTER (removed) / sum(chars) < 0.4::DOUBLE AS depleted
    FROM judged_lines
    GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(depleted, false) AS depleted, coalesce(n_removed_lines, 0) AS n_removed_lines
    FROM docs LEFT JOIN repeats USING (row_no) LEFT JOIN removals USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND NOT depleted AS kept, depleted, n_removed_lines
FROM measured
