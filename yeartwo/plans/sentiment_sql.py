"""DuckDB SQL equivalents of the comment sentiment scores and reports, run against the input tables."""

from yeartwo.plans.retention_sql import RATE
from yeartwo.plans.views_sql import STUDENT_VIEW

COMMENT_SENTIMENT = r"""
    WITH comments AS (
        SELECT DISTINCT evaluation_id, comment FROM course_evaluations
    ), split AS (
        SELECT evaluation_id,
               list_filter(
                   list_transform(
                       regexp_split_to_array(comment, '[ \t\n\v\f\r]+'),
                       lambda piece: regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
                   ),
                   lambda word: word <> ''
               ) AS words
        FROM comments
    ), words AS (
        SELECT evaluation_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), looked_up AS (
        SELECT *, word = upper(word) AND word <> lower(word) AS capitals,
               CASE WHEN kind = 'booster' THEN weight ELSE 0 END AS boost,
               CASE WHEN kind = 'negator' THEN -0.74 ELSE 1 END::DOUBLE AS flip
        FROM words LEFT JOIN sentiment_lexicon ON token = lower(word)
    ), valences AS (
        SELECT evaluation_id, kind, sign(weight) * (((
                   abs(weight) + CASE WHEN capitals AND NOT bool_and(capitals) OVER whole THEN 0.733 ELSE 0 END
                   + lag(boost, 1, 0) OVER reading) * lag(flip, 1, 1) OVER reading
                   + lag(boost, 2, 0) OVER reading * 0.95) * lag(flip, 2, 1) OVER reading
                   + lag(boost, 3, 0) OVER reading * 0.9) * lag(flip, 3, 1) OVER reading
               * CASE sign(place - min(place) FILTER (lower(word) = 'but') OVER whole)
                     WHEN -1 THEN 0.5 WHEN 1 THEN 1.5 ELSE 1 END AS valence
        FROM looked_up
        WINDOW whole AS (PARTITION BY evaluation_id), reading AS (PARTITION BY evaluation_id ORDER BY place)
    ), sums AS (
        SELECT evaluation_id, sum(valence) AS s FROM valences WHERE kind = 'term' GROUP BY ALL
    ), emphasised AS (
        SELECT evaluation_id,
               CASE WHEN abs(s) >= 1e-9
                    THEN s + sign(s) * 0.292 * least(len(string_split(comment, '!')) - 1, 4) ELSE 0 END AS s
        FROM comments LEFT JOIN sums USING (evaluation_id)
    )
    SELECT evaluation_id, round(s / sqrt(s * s + 15) * 10000) / 10000 AS sentiment FROM emphasised
"""

_SUMMARY = f"""
    SELECT student_id, count(*) AS n_evals, avg(rating) AS mean_rating,
           sum(round(sentiment * 10000)) / (10000 * count(*)) AS mean_sentiment,
           min(sentiment) AS min_sentiment, avg((sentiment < -0.1)::INT) AS share_negative
    FROM course_evaluations JOIN ({COMMENT_SENTIMENT}) USING (evaluation_id)
"""

STUDENT_SENTIMENT = f"{_SUMMARY} GROUP BY student_id"

FIRST_YEAR_FEEDBACK = f"""
    {_SUMMARY} JOIN students USING (student_id)
    WHERE term_year = cohort_year OR (term_year = cohort_year + 1 AND term_season = 'Spring')
    GROUP BY student_id
"""

SENTIMENT_VS_RETENTION = f"""
    SELECT ['Very Negative', 'Slightly Negative', 'Slightly Positive', 'Positive'][band_order] AS sentiment_band,
           band_order, count(*) AS n, {RATE} AS retention_rate
    FROM (
        SELECT returned_year_2,
               (1 + len(list_filter([-0.2, 0, 0.2], lambda edge: mean_sentiment > edge)))::INT AS band_order
        FROM ({STUDENT_SENTIMENT}) JOIN retention_outcomes USING (student_id)
    )
    GROUP BY ALL
"""

RETENTION_BY_SENTIMENT_BIN = f"""
    SELECT floor(mean_sentiment * 10)::INT AS bin_index, bin_index / 10 AS bin_start, count(*) AS n,
           {RATE} AS retention_rate
    FROM ({STUDENT_VIEW}) LEFT JOIN ({STUDENT_SENTIMENT}) USING (student_id)
    GROUP BY bin_index
"""

MOST_NEGATIVE_STUDENTS = f"""
    SELECT student_id, mean_sentiment, n_evals,
           row_number() OVER (ORDER BY mean_sentiment, student_id)::INT AS row_rank
    FROM ({STUDENT_SENTIMENT}) QUALIFY row_rank <= 20
"""

VOICE_OF_STUDENT = f"""
    SELECT count(*) AS evaluations, count(DISTINCT student_id) AS students_with_comments,
           avg(rating) AS mean_rating, (SELECT avg(mean_sentiment) FROM ({STUDENT_SENTIMENT})) AS mean_sentiment
    FROM course_evaluations
"""

ALL_COMMENTS = "SELECT * EXCLUDE (submitted_at) FROM course_evaluations"

MOST_NEGATIVE_STUDENTS_COMMENTS = (
    f"{ALL_COMMENTS} SEMI JOIN ({MOST_NEGATIVE_STUDENTS}) USING (student_id)"
)
