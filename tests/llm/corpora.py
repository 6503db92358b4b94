"""Small test corpora. All texts, addresses and pages are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from yeartwo.sources.literals import local_table

# Synthetic languages, each defined as (syllables, function words).
LANGUAGES = {
    "en": ("th ing er st ly wh ea nd ou sh".split(), "the and of to is".split()),
    "de": ("sch ung keit ö ä ß ver ge pf tz".split(), "der die und das ist".split()),
    "fr": ("eau é è oi aux ment ç elle ier ê".split(), "le la les et des".split()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  TWO",
    "  leading and trailing  ",
    "12 345 -- !!",
    "no break   em  space　 wide\u0085 next ▁ mark▁ ▁▁x",
    "ÉCOLE İstanbul ẞ ﬁ 课程 評価 😀 👩‍👩‍👧 é",
    "nul\x00byte and\x1cseparators\x7f",
    "line\r\nline\r\nline\n\nline",
    "<s> specials </s> <unk> <|endoftext|> it's they'll",
    "x" * 5000,
    "gap" + " " * 3000 + "end",
    "again " * 40,
]

# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    _boilerplate _host _host_pages _n_salts _paths _record _salt component copies count digest doc head host id
    kept lang_pred n_lines n_tokens n_words notices posterior rank rate row score value
""".split()


def prose(seed: int, n_words: int, language: str = "en") -> str:
    rng, (syllables, function_words) = random.Random(seed), LANGUAGES[language]

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(function_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new words."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return local_table(
        spark,
        zip(ids, texts, strict=True) if ids else enumerate(texts),
        "doc_id long, text string",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]],
    )


def untouched(row, *replaced: str) -> bool:
    """Return whether the columns added by ``with_conflicting_columns`` are unchanged, ignoring ``replaced``."""
    return all(
        row[name] == name
        for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        if name not in replaced
    )


def write_corpus(
    folder: Path,
    docs: Sequence[tuple],
    pages: Sequence[tuple] = (),
    labels: Sequence[tuple] = (),
) -> str:
    int64, string = pa.int64(), pa.string()
    tables = {
        "documents": (
            docs,
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            },
        ),
        "pages": (pages, {"page_id": int64, "url": string, "html": string}),
        "labels": (
            labels,
            {"doc_id": int64, "quality": pa.int32(), "toxic": pa.int32()},
        ),
    }
    for name, (rows, column_types) in tables.items():
        records = [dict(zip(column_types, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            folder / f"{name}.parquet",
        )
    return str(folder)
