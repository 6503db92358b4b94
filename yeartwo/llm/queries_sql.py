"""DuckDB implementations of the corpus reports that can be expressed in plain SQL."""

from yeartwo.llm.quality_rules import STOP_WORDS

_STOP_FORMS = ", ".join(
    f"'{form}'" for word in sorted(STOP_WORDS) for form in (word, word.capitalize())
)

EXACT_DUPLICATES = r"""
    WITH bare AS (
        SELECT doc_id, length(coalesce(text, '')) AS size,
               regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
        FROM documents
    )
    SELECT doc_id,
           first_value(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size,
           doc_id = keep_id AS kept,
           sha256(content) AS text_sha256
    FROM bare
"""

QUALITY_RULE_RESULTS = rf"""
    WITH parts AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
    ), runs AS (
        SELECT doc_id, place, list(word) OVER next_five AS run
        FROM placed
        WINDOW next_five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    ), repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
        FROM (FROM runs WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) steps(step)
        GROUP BY doc_id
    ), counts AS (
        SELECT doc_id, len(words) AS n_words,
               coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
               len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
               len(lines) AS n_lines,
               len([word FOR word IN words IF word IN ({_STOP_FORMS})]) AS n_stop_words,
               len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦▪][\s\v]')]) AS n_bullet_lines,
               len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipsis_lines
        FROM parts LEFT JOIN repeats USING (doc_id)
    ), judged AS (
        SELECT *, concat_ws(',',
            if(n_words < 10, 'n_words', NULL),
            if(word_chars / greatest(n_words, 1) NOT BETWEEN 2 AND 12, 'mean_word_length', NULL),
            if(10 * n_symbols > n_words, 'symbols_per_word', NULL),
            if(n_words >= 25 AND 50 * n_stop_words < n_words, 'stop_word_share', NULL),
            if(5 * n_repeat_words > n_words, 'repeat_word_share', NULL),
            if(10 * n_dup_lines > 3 * n_lines, 'dup_line_share', NULL),
            if(10 * n_bullet_lines > 9 * n_lines, 'bullet_line_share', NULL),
            if(n_words >= 25 AND 10 * n_ellipsis_lines > 3 * n_lines, 'ellipsis_line_share', NULL)
        ) AS failed_rules
        FROM counts
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
    FROM judged
"""

NEAR_DUPLICATES = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
               regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
    ), shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_three AS shingle
        FROM placed
        WINDOW next_three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
        QUALIFY place <= greatest(n_words - 2, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), sized AS (
        FROM shingles JOIN sizes USING (doc_id)
    ), links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS found FROM documents
        UNION
        SELECT doc_id, other FROM reached JOIN links ON found = one
    )
    SELECT doc_id, n_shingles, min(found) AS component_id, doc_id = min(found) AS kept
    FROM reached JOIN sizes USING (doc_id)
    GROUP BY doc_id, n_shingles
"""

TOP_COLLOCATIONS = r"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    ), placed AS (
        SELECT lang, words, generate_subscripts(words, 1) AS place
        FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
    ), counts AS MATERIALIZED (
        SELECT lang, words[place : place + size - 1] AS words, count(*) AS f
        FROM placed, range(1, 5) sizes(size)
        WHERE place + size - 1 <= len(placed.words)
        GROUP BY ALL HAVING count(*) >= 30
    ), held AS MATERIALIZED (
        SELECT lang, words[place : place + size - 1] AS words, f AS longer
        FROM counts, range(1, 4) starts(place), range(2, 4) sizes(size) WHERE size < len(counts.words)
    ), absorbed AS MATERIALIZED (
        SELECT lang, words FROM held JOIN counts USING (lang, words) WHERE 100 * longer >= 80 * f
    ), cuts AS MATERIALIZED (
        SELECT lang, array_to_string(words, ' ') AS phrase, f AS a, k,
               [lang] || words[:k] AS head, [lang] || words[k + 1:] AS tail
        FROM (FROM counts ANTI JOIN absorbed USING (lang, words)), range(1, 4) places(k) WHERE k < len(words)
    ), scored AS (
        SELECT lang, phrase, a, l, r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
        FROM cuts
        JOIN (SELECT [lang] || words AS head, f AS l FROM counts) USING (head)
        JOIN (SELECT [lang] || words AS tail, f AS r FROM counts) USING (tail)
        QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM scored JOIN (SELECT lang, count(*) AS n FROM placed GROUP BY lang) USING (lang)
    QUALIFY rank <= 2000
"""
