"""A naive Bayes domain classifier for text, fitted and applied using only built-in Spark functions.

A domain's keywords are all its words that are significantly rarer in other domains. Each text is represented by a few
binned features: keyword count per domain, type-token ratio and symbol-to-word ratio. Unlike bag-of-words features,
these do not accumulate with text length, so the posteriors stay calibrated. The fitted model is a column
expression, so scoring a corpus requires no join or shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_replace,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from yeartwo.functions.hashing import seeded_hash
from yeartwo.llm.expressions import collection_literal, let, null_to_empty, split_words
from yeartwo.llm.frames import with_struct_fields
from yeartwo.operators.sizing import collect_bounded
from yeartwo.session import checkpoint

MAX_DOMAINS = 64
MAX_CUES = 1_000_000

_POSTERIOR_DECIMALS = 3
_MAX_FEATURE_BIN = 10
# Keyword thresholds: the ratio of in-domain to out-of-domain relative document frequency, and its significance.
_MIN_LIFT = 20
_MIN_CHI_SQUARED = 30


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted model: keywords (``cues``) and log ``priors`` by domain; log ``likelihoods`` by feature, bin, domain."""

    domains: list[str]
    cues: list[list[str]]
    priors: list[float]
    likelihoods: list[list[list[float]]]

    def posterior(self, text: Column, words: Column) -> Column:
        table = collection_literal(self.likelihoods, "array<array<array<double>>>")
        priors = collection_literal(self.priors, "array<double>")
        log_likelihoods = zip_with(
            table,
            _extract_binned_features(text, words, self.cues),
            lambda bins, i: bins[i],
        )
        logits = aggregate(
            log_likelihoods, priors, lambda acc, x: zip_with(acc, x, lambda a, b: a + b)
        )
        return let(when(F.size(words) > 0, logits).otherwise(priors), _softmax)


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    domain: str = "domain",
    max_labelled: int = 10_000,
    seed: int = 42,
) -> DomainClassifier:
    """Fit a classifier on the documents in ``labels``, sampling at most ``max_labelled`` examples by hash.

    Labels with a null id, a null domain or no matching document are ignored. Duplicate labels count once, and a
    document with two domains is an example of both. With no examples, the classifier has no domains.

    Every word that is discriminative for a domain becomes a keyword. More than ``MAX_CUES`` in total raises an error.
    """
    sampled_labels = (
        labels.select(col(key).alias("id"), col(domain).cast("string").alias("domain"))
        .dropna()
        .distinct()
        .join(docs.select(col(key).alias("id")), "id", "left_semi")
        .orderBy(seeded_hash(seed, "domain examples", "id"), "id", "domain")
        .limit(max_labelled)
    )
    texts = docs.select(col(key).alias("id"), null_to_empty(text).alias("text"))
    examples = checkpoint(
        texts.join(broadcast(sampled_labels), "id").select("domain", "text")
    )
    sizes = dict(
        sorted(
            collect_bounded(examples.groupBy("domain").count(), MAX_DOMAINS, "domains")
        )
    )
    if not sizes:
        return DomainClassifier([], [], [], [[[]] * (_MAX_FEATURE_BIN + 1)] * 2)

    keywords = _find_domain_keywords(examples, sizes)
    bins = let(
        split_words("text"),
        lambda words: _extract_binned_features(col("text"), words, keywords),
    )
    grouped = examples.select(
        posexplode(bins).alias("trait", "grade"), "domain"
    ).groupBy("trait", "grade", "domain")
    bin_counts = {tuple(group_key): n for *group_key, n in grouped.count().collect()}

    def log_likelihoods(feature: int, bin_id: int) -> list[float]:
        """Smooth with one pseudocount split in proportion to domain size, so an unseen bin favours no domain."""
        return [
            math.log(bin_counts.get((feature, bin_id, name), 0) / size + 1 / total)
            for name, size in sizes.items()
        ]

    total = sum(sizes.values())
    features = range(len(sizes) + 2)
    likelihoods = [
        [log_likelihoods(feature, bin_id) for bin_id in range(_MAX_FEATURE_BIN + 1)]
        for feature in features
    ]
    return DomainClassifier(
        list(sizes),
        keywords,
        [math.log(size / total) for size in sizes.values()],
        likelihoods,
    )


def with_posteriors(
    docs: DataFrame, classifier: DomainClassifier, text: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``posterior``, the probabilities of ``classifier.domains`` to about three decimals.

    Texts with no words, including nulls, get the priors. Existing columns with the same names are replaced.
    """

    def predict(words: Column) -> Column:
        rounded = transform(
            classifier.posterior(null_to_empty(text), words),
            lambda p: F.round(p, _POSTERIOR_DECIMALS),
        )
        return struct(
            F.size(words).cast("long").alias("n_words"),
            let(rounded, _normalise).alias("posterior"),
        )

    return with_struct_fields(docs, let(split_words(text), predict))


def _find_domain_keywords(
    examples: DataFrame, sizes: dict[str, int]
) -> list[list[str]]:
    """Return all keywords per domain. Weak ones are kept, as they may be the only ones in a low-resource language."""
    words = examples.select(
        "domain", explode(array_distinct(split_words("text"))).alias("word")
    )
    domain_counts = array(*[count_if(col("domain") == name) for name in sizes])
    counts = words.groupBy("word").agg(
        domain_counts.alias("counts"), count("*").alias("anywhere")
    )

    total = sum(sizes.values())
    size = collection_literal(list(sizes.values()), "array<double>")[col("number")]
    domain_freq = col("inside")
    overall_freq = col("anywhere")
    marginal_product = size * (total - size) * overall_freq * (total - overall_freq)
    chi_squared = try_divide(
        total * (domain_freq * total - overall_freq * size) ** 2, marginal_product
    )
    has_min_lift = (
        domain_freq * (total - size) >= _MIN_LIFT * (overall_freq - domain_freq) * size
    )
    by_domain = counts.select(
        "word", "anywhere", posexplode("counts").alias("number", "inside")
    )
    candidates = by_domain.filter(has_min_lift & (chi_squared >= _MIN_CHI_SQUARED))
    keyword_rows = collect_bounded(
        candidates.select("number", "word"), MAX_CUES, "cue words"
    )
    return [
        sorted(row.word for row in keyword_rows if row.number == domain_id)
        for domain_id in range(len(sizes))
    ]


def _extract_binned_features(
    text: Column, words: Column, keywords: Sequence[list[str]]
) -> Column:
    """Return the binned features: type-token and symbol-to-word ratios in tenths, then keyword count per domain."""

    def bin_features(unique_words: Column) -> Column:
        n_words = greatest(F.size(words), lit(1))
        n_symbols = length(regexp_replace(text, r"[\p{L}\s]++", ""))
        hit_counts = [
            _count_keywords(unique_words, domain_keywords)
            for domain_keywords in keywords
        ]
        features = [
            floor(10.0 * F.size(unique_words) / n_words),
            floor(10.0 * n_symbols / n_words),
            *hit_counts,
        ]
        return array(
            *[least(feature, lit(_MAX_FEATURE_BIN)).cast("int") for feature in features]
        )

    return let(array_distinct(words), bin_features)


def _count_keywords(words: Column, keywords: list[str]) -> Column:
    """Count keyword matches. Spark builds the ``isin`` set once, so per-row cost does not depend on its size."""
    return F.size(F.filter(words, lambda word: word.isin(keywords)))


def _softmax(logits: Column) -> Column:
    return let(
        transform(logits, lambda logit: exp(logit - array_max(logits))), _normalise
    )


def _normalise(values: Column) -> Column:
    total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
    return let(
        total, lambda denominator: transform(values, lambda value: value / denominator)
    )
