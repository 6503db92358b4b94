"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages except the last
preserve the input columns, regardless of their names. Every stage processes texts of any length without truncation,
treats null text as empty, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from yeartwo.llm import corpus
from yeartwo.llm.domains import fit_domain_classifier
from yeartwo.llm.exact_dedup import drop_exact_duplicates
from yeartwo.llm.language import fit_languages, filter_by_language_score
from yeartwo.llm.mixing import MixtureTargets, mix_documents
from yeartwo.llm.near_dedup import drop_near_duplicates
from yeartwo.llm.sketches import SimilarityConfig
from yeartwo.operators.sizing import repartition_if_small
from yeartwo.session import new_run_folder
from yeartwo.sources import files

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. The default uses about 100 MB off-heap per task on text data."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, "8m")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on ``lang`` and drop texts that have no letters or no dominant known language.

    Rows are not dropped for having a null ``lang``. If no row is labelled, every text containing a letter is kept.
    Duplicate rows are kept or dropped together, and ties between languages are broken alphabetically.
    """
    _configure_arrow_batch_size(spark)
    return filter_by_language_score(docs, fit_languages(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest text, then the lowest id (nulls last).

    Fully identical rows are reduced to exactly one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (similarity >= 0.8 on five-word shingles).

    Rows with no words or a null id are kept. Rows sharing an id count as one document and are reduced to one row.
    """
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weight, never upsampling. Keep all rows if there are no labels.

    Rows with the same id, including null, share one random draw. Texts with no words have zero weight.
    """
    classifier = fit_domain_classifier(docs, corpus.domain_labels(spark, sf_dir))
    targets = MixtureTargets(
        corpus.DOMAIN_WEIGHTS,
        max_rate=1.0,
        tolerance=1e-3,
        ceilings=corpus.DOMAIN_CEILINGS,
    )
    return mix_documents(docs, classifier, targets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its sequence position and token ids. Null text yields one EOS token.

    All rows are packed, including duplicates and null ids. Pieces of equal length are placed in input order.
    """
    _configure_arrow_batch_size(spark)
    return corpus.training_pieces(docs)


def pack_and_pad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack like ``pack_sequences``, but return one row per padded sequence with a list of its pieces."""
    _configure_arrow_batch_size(spark)
    return corpus.training_sequences(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None, padded: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet for the next stage to read.

    Results go to subdirectories of ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    Existing output is never overwritten. If ``padded`` is true, the last stage is ``pack_and_pad``.
    """
    work_dir = work_dir or new_run_folder(spark, "corpus")
    docs = repartition_if_small(corpus.read_table(spark, sf_dir, "documents"))
    batch_size_was_set = spark.conf.get(BATCH_SETTING, None) is not None
    try:
        for name, stage in (
            [*STAGES[:-1], ("packing", pack_and_pad)] if padded else STAGES
        ):
            result_df, path = stage(spark, docs, sf_dir), files.join(work_dir, name)
            result_df.write.parquet(path)
            docs = spark.read.schema(result_df.schema).parquet(path)
        return docs
    finally:
        if not batch_size_was_set:
            spark.conf.unset(BATCH_SETTING)
