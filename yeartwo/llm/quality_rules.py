"""Text quality filters: a table of thresholds compiled into a single projection of built-in functions.

No explode, join or shuffle is needed, and a text of n words takes O(n log n) time.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from yeartwo.llm.expressions import WORD_PATTERN, let, null_to_empty, split_words
from yeartwo.llm.frames import with_struct_fields

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al como con del el es las lo los no para por se su una y
    """.split())

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = sorted({count for counts in RATIOS.values() for count in counts})

_BULLET_LINE = r"^\s*[-*•‣◦▪]\s"
_ELLIPSIS_LINE = r"(?:\.\.\.|…)\s*+\z"


class Threshold(NamedTuple):
    """Inclusive bounds on a count or ratio, enforced for texts with at least ``from_words`` words."""

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


THRESHOLDS = (
    Threshold("n_words", low=10),
    Threshold("mean_word_length", low=2, high=12),
    Threshold("symbols_per_word", high=0.1),
    Threshold("stop_word_share", low=0.02, from_words=25),
    Threshold("repeat_word_share", high=0.2),
    Threshold("dup_line_share", high=0.3),
    Threshold("bullet_line_share", high=0.9),
    Threshold("ellipsis_line_share", high=0.3, from_words=25),
)


def apply_quality_rules(
    docs_df: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``COUNTS`` columns, a ``failed_rules`` array of out-of-bounds measures, and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate
    an earlier one. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    Stop words match in lowercase or capitalised form.

    Null is treated as empty text, so all its counts and ratios are 0. Each row is evaluated in full and
    independently, including duplicates. Existing columns with the same names are overwritten, and empty input
    produces empty output.
    """
    unknown_measures = sorted(
        {rule.measure for rule in thresholds} - {*COUNTS, *RATIOS}
    )
    if unknown_measures:
        raise ValueError(f"Unknown measures: {', '.join(unknown_measures)}.")

    def evaluate_rules(counts: Column) -> Column:
        violations = [
            when(_violates_rule(rule, counts), rule.measure) for rule in thresholds
        ]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        fields = [counts[name].alias(name) for name in COUNTS]
        return struct(
            *fields,
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    return with_struct_fields(
        docs_df, let(_text_counts(null_to_empty(text_col), stop_words), evaluate_rules)
    )


def _violates_rule(rule: Threshold, counts: Column) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = counts[numerator] / greatest(counts[denominator], lit(1))
    else:
        value = counts[rule.measure]
    return (counts["n_words"] >= rule.from_words) & (
        (value < lit(rule.low)) | (value > lit(rule.high))
    )


def _text_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE))
            ),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        struct(split_words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes, so the n-gram strings are only built for those that do.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    hashes = transform(starts, lambda start: xxhash64(*ngram_at(start)))
    ngrams = transform(
        starts,
        lambda i: struct(concat_ws(" ", *ngram_at(i)).alias("text"), i.alias("start")),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(let(sort_array(ngrams), _repeated_window_starts), _count_covered_words)
        )
    )


def _repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start offsets of repeated n-grams. ``windows`` must be sorted so duplicates are adjacent."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return (window["text"] == get(windows, i - 1)["text"]) | (
            window["text"] == get(windows, i + 1)["text"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the n-grams at ``starts``, clipping each at the next start to avoid double counting."""
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
