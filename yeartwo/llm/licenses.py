"""Fuzzy matching of short license notices.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every match contains at
least one seed unchanged. An Aho-Corasick automaton finds all seeds in a single pass, and only a small window
around each hit is verified with the regex library's fuzzy matching.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from yeartwo.llm.batches import iter_utf8, cache_per_worker
from yeartwo.llm.expressions import null_to_empty
from yeartwo.llm.frames import with_struct_fields


class Notice(NamedTuple):
    """A license phrase to search for. Words in ``verbatim`` distinguish the license and must match exactly."""

    label: str
    phrase: str
    max_edits: int = 0
    verbatim: str = ""


# Standard notice phrases for common licenses.
NOTICES = (
    Notice("agpl", "gnu affero general public license", 3),
    Notice("all-rights-reserved", "all rights reserved", 1),
    Notice("apache-2", "apache license version 2", 2, verbatim="2"),
    Notice("apache-2", "spdx license identifier apache 2", 2, verbatim="2"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by", "creative commons attribution 4 0", 2, verbatim="4 0"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc0", "cc0 1 0 universal", 1, verbatim="cc0"),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "under the mit license", 2, verbatim="mit"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "spdx license identifier mit", 2, verbatim="mit"),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 2),
)

_RESULT_SCHEMA = (
    "n_words long, notices array<struct<label: string, phrase: string, edits: int, score: double,"
    " start_word: long, start_char: long, end_char: long, matched: string>>"
)

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(0x100)
).lower()


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of all license notice matches ordered by position.

    Words are runs of digits, letters and non-ASCII characters. A-Z is lowercased and separators collapse to a
    single space. Matches align with word boundaries. Each has the notice's ``label`` and ``phrase``, the number of
    ``edits`` (character insertions, deletions or substitutions), a ``score`` of 1 - edits / phrase length, its
    ``start_word``, and the ``matched`` original text from ``start_char`` to ``end_char`` (exclusive). Offsets are
    zero-based. When matches of the same notice overlap, all exact matches are returned; otherwise the one with the
    fewest edits is kept, with ties broken by earliest position.

    Null is treated as empty text. Each row, including duplicates, is scanned independently and in full. Existing
    columns with the same names are overwritten. Empty input produces an empty DataFrame.
    """
    for notice in notices:
        if (
            not 0
            <= 2 * notice.max_edits
            < len(_normalise_text(notice.phrase.encode()).strip(" "))
        ):
            raise ValueError(
                f"The notice {notice.phrase!r} is too short for {notice.max_edits} edits."
            )
    get_scanner = cache_per_worker(
        docs.sparkSession, _Scanner, [tuple(notice) for notice in notices]
    )
    result_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))

    @arrow_udf(_RESULT_SCHEMA)
    def license_notices(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(get_scanner().scan, iter_utf8(texts))), result_type)

    return with_struct_fields(docs, license_notices(null_to_empty(text)))


def _normalise_text(text: bytes) -> str:
    """Return the normalised words joined by single spaces, with a leading and a trailing space."""
    return b" ".join([b"", *text.translate(_NORMALISATION_TABLE).split(), b""]).decode(
        errors="replace"
    )


class _Match(NamedTuple):
    """A matched span in the normalised text."""

    edits: int
    start: int
    end: int


class _Pattern:
    def __init__(self, notice: Notice):
        self.notice = notice
        self.phrase = _normalise_text(notice.phrase.encode()).strip(" ")
        self._verbatim = set(_normalise_text(notice.verbatim.encode()).split())
        phrase_regex = f"(?:{re.escape(self.phrase)})"
        self._within = [
            regex.compile(f"(?<= )(?! ){phrase_regex}{{e<={edits}}}(?<! )(?= )")
            for edits in range(notice.max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed with the offset of its last character in the phrase."""
        n_seeds = self.notice.max_edits + 1
        for start, stop in pairwise(
            len(self.phrase) * n // n_seeds for n in range(n_seeds + 1)
        ):
            yield self.phrase[start:stop], stop - 1

    def verify(self, normalised_text: str, start: int) -> _Match | None:
        """Return the match with the fewest edits near the candidate offset ``start``, or None."""
        max_edits = self.notice.max_edits
        search_window = {
            "pos": max(start - max_edits, 0),
            "endpos": start + len(self.phrase) + max_edits + 1,
        }
        if not self._within[-1].search(normalised_text, **search_window):
            return None
        for edits, pattern in enumerate(self._within):
            for match in pattern.finditer(
                normalised_text, overlapped=True, **search_window
            ):
                if self._verbatim <= set(match[0].split(" ")):
                    return _Match(edits, *match.span())
        return None


class _Scanner:
    def __init__(self, notices: Sequence[tuple]):
        self._patterns = [
            _Pattern(Notice(*notice)) for notice in dict.fromkeys(notices)
        ]
        seed_index = defaultdict(list)
        for pattern in self._patterns:
            for seed, end_offset in pattern.seeds():
                seed_index[seed].append((pattern, end_offset))
        self._seeds = ahocorasick.Automaton()
        for seed, pattern_offsets in seed_index.items():
            self._seeds.add_word(seed, pattern_offsets)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        normalised_text = _normalise_text(text)
        candidates = defaultdict(set)
        for hit_end, pattern_offsets in (
            self._seeds.iter(normalised_text) if self._patterns else ()
        ):
            for pattern, end_offset in pattern_offsets:
                candidates[pattern].add(hit_end - end_offset)
        matches = [
            (match, pattern)
            for pattern, starts in candidates.items()
            for match in _drop_overlapping_matches(
                {pattern.verify(normalised_text, start) for start in starts} - {None}
            )
        ]
        return normalised_text.count(" ") - 1, (
            _to_original_spans(text, normalised_text, matches) if matches else []
        )


def _drop_overlapping_matches(matches: set[_Match]) -> Iterator[_Match]:
    covered_offsets = set()
    for match in sorted(matches):
        if match.edits == 0 or covered_offsets.isdisjoint(
            range(match.start, match.end)
        ):
            covered_offsets.update(range(match.start, match.end))
            yield match


def _to_original_spans(
    text: bytes, normalised_text: str, matches: list[tuple[_Match, _Pattern]]
) -> list[tuple]:
    """Map matches in the normalised text to word and character offsets in the original text."""
    original_text = text.decode(errors="replace")
    space_offsets = np.flatnonzero(_is_space(normalised_text))
    word_boundaries = np.flatnonzero(
        np.diff(
            _is_space(
                f" {text.translate(_NORMALISATION_TABLE).decode(errors='replace')} "
            )
        )
    ).tolist()
    spans = []
    for match, pattern in sorted(
        matches, key=lambda entry: (entry[0].start, entry[1].notice)
    ):
        start_word, end_word = np.searchsorted(
            space_offsets, [match.start - 1, match.end]
        ).tolist()
        start = word_boundaries[2 * start_word]
        end = word_boundaries[2 * end_word - 1]
        score = 1 - match.edits / len(pattern.phrase)
        label, phrase = pattern.notice[:2]
        spans.append(
            (
                label,
                phrase,
                match.edits,
                score,
                start_word,
                start,
                end,
                original_text[start:end],
            )
        )
    return spans


def _is_space(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4") == 0x20
