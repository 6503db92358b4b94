"""DuckDB SQL equivalents of the tokenization, vocabulary and term counts, run against the input tables."""

from yeartwo.functions.text import STOP_WORDS
from yeartwo.plans.sentiment_sql import STUDENT_SENTIMENT

_WORDS = f"""
    list_filter(
        regexp_split_to_array(lower(comment), '[^a-z]+'),
        lambda word: length(word) >= 3 AND word NOT IN {STOP_WORDS}
    )
"""
_DISTINCT_COMMENTS = "SELECT DISTINCT evaluation_id, comment FROM course_evaluations"

COMMENT_TOKENS = f"""
    SELECT evaluation_id, coalesce(array_to_string(words, ' '), '') AS tokens, len(words)::INT AS n_tokens
    FROM (SELECT evaluation_id, {_WORDS} AS words FROM ({_DISTINCT_COMMENTS}))
"""

COMMENT_VOCABULARY = f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index,
           count(DISTINCT document) AS doc_count, count(*) AS total_count
    FROM (
        SELECT document, unnest({_WORDS}) AS term
        FROM (SELECT row_number() OVER () AS document, comment FROM course_evaluations)
    )
    GROUP BY term
    HAVING doc_count >= 5 AND doc_count * 100 <= 85 * (SELECT count(*) FROM course_evaluations)
"""

COMMENT_TERM_COUNTS = f"""
    SELECT evaluation_id, term, term_index, count(*)::INT AS term_count
    FROM (SELECT evaluation_id, unnest({_WORDS}) AS term FROM ({_DISTINCT_COMMENTS}))
    JOIN ({COMMENT_VOCABULARY}) USING (term)
    GROUP BY ALL
"""

# Invariants that hold regardless of which topics the model learns.
TERMS_PER_COMMENT = f"""
    SELECT evaluation_id, coalesce(sum(term_count), 0)::INT AS n_terms
    FROM ({_DISTINCT_COMMENTS}) LEFT JOIN ({COMMENT_TERM_COUNTS}) USING (evaluation_id) GROUP BY ALL
"""

TOTALS_OVER_ALL_TOPICS = f"""
    SELECT count(*) AS n, sum(returned_year_2)::DOUBLE AS retained, sum(mean_sentiment) AS sentiment
    FROM ({STUDENT_SENTIMENT}) JOIN retention_outcomes USING (student_id)
"""
