"""Language identification for documents that may mix languages (after Lui, Lau and Baldwin, 2014).

A language is a distribution over character n-grams, and a document is a mixture of languages.
Expectation-maximisation estimates its proportions. Languages then enter the document's set in order
of their proportion, for as long as each raises the log-likelihood by more than a penalty.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from yeartwo.errors import YearTwoError
from yeartwo.llm.batches import iter_texts, cache_per_worker, iter_utf8_chunks
from yeartwo.llm.expressions import collection_literal, null_to_empty
from yeartwo.llm.frames import top_k_per_group, with_struct_fields
from yeartwo.operators.sizing import collect_bounded
from yeartwo.session import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_LABELLED = 2000
MAX_MODEL_BYTES = 128 << 20

_BYTES_PER_ENTRY = 17
_MAX_NGRAM_LENGTH = 4
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Unicode has no letters beyond its fourth plane.
_LETTER_PLANES_END = 0x40000
# Every language borrows this share of its n-grams from all the others, as names and loanwords.
_SMOOTHING_WEIGHT = 0.01
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """The n-gram with the 64-bit hash ``ngrams[n]`` occurred ``counts[n]`` times in ``languages[numbers[n]]``.

    The entries are sorted by hash. A language has none for the n-grams that it lacks.
    """

    languages: list[str]
    ngrams: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_labelled: int = MAX_LABELLED,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Count the n-grams of each language's labelled texts, or of ``max_labelled`` of them drawn by a hash of the text.

    Texts are counted whole, and a repeated one once. Null labels and texts without letters teach nothing, so an empty
    table gives a model without languages. The model keeps every distinct n-gram of each language, at 17 bytes apiece,
    and goes to every worker. It is measured first: more than ``max_model_bytes`` or ``MAX_LANGUAGES`` is an error.
    """
    examples = labelled.select(
        col(label).cast("string").alias("lang"), null_to_empty(text).alias("text")
    ).dropna()
    languages, examples = _sample_per_language(examples, max_labelled)
    alphabet = cache_per_worker(labelled.sparkSession, _alphabet)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                for chunk in iter_utf8_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    ngrams = _ngrams(
                        b" ".join(chunk).decode(errors="replace"), alphabet()
                    )
                    distinct, counts = np.unique(ngrams, return_counts=True)
                    numbers = np.full(
                        len(distinct), languages.index(language), np.int16
                    )
                    yield pa.record_batch(
                        {
                            "ngram": distinct.view(np.int64),
                            "number": numbers,
                            "n": counts,
                        }
                    )

    counted = examples.mapInArrow(count_ngrams, "ngram long, number short, n long")
    stored = checkpoint(counted.groupBy("ngram", "number").agg(F.sum("n").alias("n")))
    if (n_bytes := _BYTES_PER_ENTRY * stored.count()) > max_model_bytes:
        advice = "Lower max_labelled or raise max_model_bytes."
        raise YearTwoError(f"The language model would take {n_bytes:,} bytes. {advice}")
    cells = stored.toArrow()
    ngrams = cells["ngram"].to_numpy().view(np.uint64)
    counts = cells["n"].to_numpy()
    learned, numbers = np.unique(cells["number"].to_numpy(), return_inverse=True)
    order = np.lexsort((numbers, ngrams))
    numbers = numbers.astype(np.min_scalar_type(MAX_LANGUAGES - 1))
    return LanguageModel(
        [languages[n] for n in learned], ngrams[order], numbers[order], counts[order]
    )


def _sample_per_language(
    examples: DataFrame, max_labelled: int
) -> tuple[list[str], DataFrame]:
    """The languages, and each one's distinct texts with the lowest hashes. No other text is shuffled."""
    draw = xxhash64("text")
    draws = examples.select("lang", draw.alias("draw")).distinct()
    lowest = top_k_per_group(
        draws, "lang", [col("draw")], max_labelled, spread_by="draw"
    )
    last_drawn = dict(
        collect_bounded(
            lowest.groupBy("lang").agg(F.max("draw")), MAX_LANGUAGES, "languages"
        )
    )
    is_drawn = draw <= collection_literal(last_drawn, "map<string, long>")[col("lang")]
    return sorted(last_drawn), examples.filter(is_drawn).distinct()


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_gain: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, the selected set as ``(lang, share)``, largest first.

    A further language must gain ``min_gain`` nats per n-gram, and the Bayesian information criterion's charge for
    its parameter. ``score`` is the main language's share times the share of letters that the model has seen, so it
    is low for mixed texts and unknown scripts. Ties go to the alphabetically first language.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model learned nothing.
    Each row is judged whole and by its text alone, repeated or not. The new columns replace any of the same
    names, and an empty table stays empty.
    """
    entries = model.ngrams, model.numbers, model.counts
    mixture = cache_per_worker(
        docs.sparkSession, _Mixture, model.languages, *entries, min_gain
    )
    share = pa.struct({"lang": pa.string(), "share": pa.float64()})
    result = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "languages": pa.list_(share)}
    )

    @arrow_udf(
        "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    )
    def language_mixture(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(mixture().identify, iter_texts(texts))), result)

    # So marked, it is not run a second time for a filter on its result.
    return with_struct_fields(
        docs, language_mixture.asNondeterministic()(null_to_empty(text))
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """The rows whose main language is known and scores at least ``min_score``, with their columns unchanged.

    A model that learned nothing has no ground to reject a text, so then only the rows without a letter go.
    """
    if not model.languages:
        return docs.filter(col(text).rlike(r"\p{L}"))
    judged = identify_languages(
        docs.select(struct("*").alias("row"), col(text).alias("text")), model
    )
    return judged.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _alphabet() -> np.ndarray:
    """For each code point, its lower case if it is a letter or a mark, and a space otherwise."""
    characters = map(chr, range(_LETTER_PLANES_END))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0x20
            for c in characters
        ],
        np.uint32,
    )


def _ngrams(text: str, alphabet: np.ndarray) -> np.ndarray:
    """Each letter's code point, and the 64-bit hashes of the n-grams within each word and the spaces around it."""
    codes = alphabet.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
    )
    is_letter = codes != 0x20
    hashes = codes.astype(np.uint64) * _GOLDEN_RATIO
    found = [codes[is_letter].astype(np.uint64)]
    within_word = np.ones(len(codes) - 1, bool)
    for length in range(2, _MAX_NGRAM_LENGTH + 1):
        hashes = (
            (hashes[:-1] >> np.uint64(32)) ^ hashes[:-1] ^ codes[length - 1 :]
        ) * _GOLDEN_RATIO
        if length > 2:
            within_word = within_word[:-1] & is_letter[length - 2 : -1]
            found.append(hashes[within_word])
    return np.concatenate(found)


def fit_proportions(
    likelihoods: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """The most likely proportions of the languages (rows), and their mean log-likelihood.

    ``weights`` are the shares of the n-grams (columns) in the document.
    """
    proportions = np.full(len(likelihoods), 1 / len(likelihoods), likelihoods.dtype)
    for _ in range(_MAX_ITERATIONS if len(likelihoods) > 1 else 0):
        before = proportions
        proportions = before * (likelihoods @ (weights / (before @ likelihoods)))
        if abs(proportions - before).max() < _CONVERGENCE_TOLERANCE:
            break
    return proportions, float(np.log(proportions @ likelihoods) @ weights)


class _Mixture:
    def __init__(
        self,
        languages: list[str],
        ngrams: np.ndarray,
        numbers: np.ndarray,
        counts: np.ndarray,
        min_gain: float,
    ):
        self._languages = languages
        self._min_gain = min_gain
        self._alphabet = _alphabet()
        self._ngrams, self._starts, self._sizes = np.unique(
            ngrams, return_index=True, return_counts=True
        )
        self._numbers = numbers
        own = counts / np.bincount(numbers, counts)[numbers]
        pooled = np.add.reduceat(own, self._starts) / max(len(languages), 1)
        # Dividing an n-gram's likelihoods by one number changes no comparison.
        relative = own / pooled.repeat(self._sizes)
        self._likelihoods = (
            (1 - _SMOOTHING_WEIGHT) * relative + _SMOOTHING_WEIGHT
        ).astype(np.float32)

    def identify(self, text: str) -> tuple[str, float, list[tuple[str, float]]]:
        ngrams = _ngrams(text, self._alphabet)
        if not (self._languages and len(ngrams) and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0, []
        distinct, counts = np.unique(ngrams, return_counts=True)
        weights = (counts / len(ngrams)).astype(np.float32)
        likelihoods, is_seen = self._look_up(distinct)
        # N-grams of three lengths overlap, so they are about three times as many as the observations.
        penalty = self._min_gain + 3 * math.log(len(ngrams) + 1) / (2 * len(ngrams))
        chosen, proportions = _select_languages(likelihoods, weights, penalty)

        shares = (proportions / proportions.sum(dtype=np.float64)).tolist()
        ranked = sorted(
            zip((self._languages[n] for n in chosen), shares),
            key=lambda entry: (-entry[1], entry[0]),
        )
        letters = counts * (distinct < _LETTER_PLANES_END)
        seen_share = int(letters[is_seen].sum()) / int(letters.sum())
        return ranked[0][0], ranked[0][1] * seen_share, ranked

    def _look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likelihoods by language and n-gram, and which n-grams were seen. An unseen one favours no language."""
        places = np.minimum(self._ngrams.searchsorted(ngrams), len(self._ngrams) - 1)
        is_seen = self._ngrams[places] == ngrams
        sizes = self._sizes[places] * is_seen
        columns = np.arange(len(ngrams)).repeat(sizes)
        entries = (
            np.arange(len(columns))
            + (self._starts[places] + sizes - sizes.cumsum())[columns]
        )
        likelihoods = np.empty((len(self._languages), len(ngrams)), np.float32)
        likelihoods[:] = np.where(is_seen, _SMOOTHING_WEIGHT, 1.0)
        likelihoods[self._numbers[entries], columns] = self._likelihoods[entries]
        return likelihoods, is_seen


def _select_languages(
    likelihoods: np.ndarray, weights: np.ndarray, penalty: float
) -> tuple[list[int], np.ndarray]:
    """The languages that are each worth their penalty, and their proportions."""
    overall, best_possible = fit_proportions(likelihoods, weights)
    first, *rest = np.argsort(-overall, kind="stable").tolist()
    chosen = [first]
    proportions, reached = fit_proportions(likelihoods[chosen], weights)
    for language in rest:
        if best_possible - reached <= penalty:
            break
        extended, improved = fit_proportions(likelihoods[[*chosen, language]], weights)
        if improved - reached > penalty:
            chosen = [*chosen, language]
            proportions = extended
            reached = improved
    return chosen, proportions
