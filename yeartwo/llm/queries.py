"""Queries that each run one operator over a full table in a corpus directory and return a flat report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from yeartwo.llm import corpus
from yeartwo.llm.collocations import Phrases, mine_collocations
from yeartwo.llm.domains import fit_domain_classifier, with_posteriors
from yeartwo.llm.exact_dedup import find_exact_duplicates
from yeartwo.llm.expressions import collection_literal, extract_host, null_to_empty
from yeartwo.llm.html_extraction import extract_main_text
from yeartwo.llm.language import fit_languages, identify_languages
from yeartwo.llm.licenses import scan_licenses
from yeartwo.llm.line_dedup import drop_boilerplate_lines
from yeartwo.llm.markup import extract_visible_text
from yeartwo.llm.mixing import MixtureTargets, fit_sampling_rates, with_copy_counts
from yeartwo.llm.near_dedup import find_near_duplicates
from yeartwo.llm.quality_rules import apply_quality_rules
from yeartwo.llm.sketches import SimilarityConfig
from yeartwo.llm.token_counts import count_tokens
from yeartwo.llm.vocabularies import tokenizer_path
from yeartwo.llm.whitening import (
    fit_whitening,
    identity_error,
    filter_valid_vectors,
    whiten,
)
from yeartwo.operators.sizing import repartition_if_small
from yeartwo.session import checkpoint

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
COLLOCATIONS_PER_LANGUAGE = 2000
GRID_STEPS = 256
WHITENED_COMPONENTS = 4

# License phrases whose exact matches are counted in the license report.
BASE_PHRASES = ["under the mit license", "apache license version 2", "cc by nc"]


def _read_documents(spark: SparkSession, sf_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_if_small(corpus.read_table(spark, sf_dir, "documents")).select(
        "doc_id", "text", *extra_cols
    )


def mixture_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's domain posteriors, with its sampling rate and copy count for the target mixture.

    ``weight_miss`` is the largest remaining deviation of a domain from its target, as a fraction of the mixture.
    """
    docs_df = _read_documents(spark, sf_dir, "source")
    classifier = fit_domain_classifier(docs_df, corpus.domain_labels(spark, sf_dir))
    scored_df = checkpoint(with_posteriors(docs_df, classifier).drop("text"))
    rates = fit_sampling_rates(
        scored_df,
        classifier.domains,
        MixtureTargets(corpus.DOMAIN_WEIGHTS, ceilings=corpus.DOMAIN_CEILINGS),
    )
    posteriors = map_from_arrays(
        collection_literal(classifier.domains, "array<string>"), "posterior"
    )
    posterior_cols = [
        coalesce(posteriors[name], lit(0.0)).alias(f"p_{name}")
        for name in corpus.DOMAIN_WEIGHTS
    ]
    return with_copy_counts(scored_df, rates).select(
        *[
            "doc_id",
            "source",
            col("n_words").alias("n_tokens"),
            *posterior_cols,
            "rate",
            "copies",
        ],
        lit(rates.miss).alias("weight_miss"),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token IDs."""
    return corpus.training_pieces(
        corpus.read_table(spark, sf_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's visible text after removing boilerplate lines repeated across its site."""
    pages_df = repartition_if_small(corpus.read_table(spark, sf_dir, "pages"))
    cleaned_df = drop_boilerplate_lines(
        pages_df.select("page_id", "url", extract_visible_text("html").alias("text"))
    )
    return cleaned_df.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        "text",
        "n_lines",
        "n_dropped_lines",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality counts, whether it is too short or repetitive, and whether it passes all rules."""
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    return apply_quality_rules(_read_documents(spark, sf_dir)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on three-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, sf_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def document_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(
        _read_documents(spark, sf_dir),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    n_bytes = octet_length(null_to_empty("text")).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact ``BASE_PHRASES`` matches, all detected licenses, and the best match score."""

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    base_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(BASE_PHRASES),
    )
    return scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start_word"]).alias("first_word"),
        array_max(base_matches["start_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels("notices.label").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and the DOM path it was extracted from."""
    extracted_df = extract_main_text(
        repartition_if_small(corpus.read_table(spark, sf_dir, "pages"))
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "content_path", "by_consensus"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language and language set, holding out a third of documents from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs_df = _read_documents(spark, sf_dir, "lang").withColumn("held_out", is_held_out)
    predictions_df = identify_languages(
        docs_df, fit_languages(docs_df.filter(~col("held_out")))
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        array_join("languages.lang", ",").alias("languages"),
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times.

    ``a`` is the phrase frequency, ``l`` and ``r`` are the frequencies of the left and right parts of its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    phrase_config = Phrases(min_count=30, max_words=4)
    top_df = mine_collocations(
        _read_documents(spark, sf_dir, "lang"),
        phrase_config,
        top=COLLOCATIONS_PER_LANGUAGE,
    )
    renamed_df = top_df.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "lang_words": "n"}
    )
    return renamed_df.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize embeddings and whiten them along the top four principal components of the distinct quantized points.

    Values are rounded down to steps of 1/256. ``deviation`` is the exact squared distance from the mean of the
    distinct points, multiplied by ``n`` squared; it is null on 64-bit overflow.
    """
    quantized = transform("embedding", lambda x: floor(x * GRID_STEPS)).alias("point")
    df = filter_valid_vectors(
        repartition_if_small(corpus.read_embeddings(spark, sf_dir))
    ).select("vec_id", quantized)
    points_df = checkpoint(df.select("point").distinct())
    model = fit_whitening(points_df, "point", WHITENED_COMPONENTS)

    totals = (
        points_df.select(posexplode("point"))
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    n = lit(model.count).cast("long")
    sums = collection_literal([total for _, total in sorted(totals)], "array<long>")
    offsets = zip_with(
        "point", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        offsets, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    whitened_df = whiten(df.withColumn("deviation", deviation), model, "point")
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        collection_literal(model.explained.tolist(), "array<double>")[
            col("axis")
        ].alias("explained"),
        lit(identity_error(points_df, model, "point")).alias("identity_error"),
    )
