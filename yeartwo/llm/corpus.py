"""Corpus table readers, and settings shared by the named queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from yeartwo.llm.packing import pack_documents, pad_sequences, unpack_sequences
from yeartwo.llm.vocabularies import tokenizer_path
from yeartwo.sources import files

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality long, toxic long",
}

# Target fraction of training tokens per ``domain_labels`` domain, and the domains whose target is only an upper bound.
DOMAIN_WEIGHTS = {"prose": 0.88, "low_quality": 0.06, "toxic": 0.06}
DOMAIN_CEILINGS = ("low_quality", "toxic")

TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(folder, f"{name}.parquet")
    )


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``vec_id`` and ``embedding``. The schema is inferred because the files may store floats or doubles."""
    raw_df = spark.read.parquet(files.join(folder, "embeddings.parquet"))
    return raw_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )


def domain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``domain`` of each labelled ``doc_id``, or null where the labels are inconclusive."""
    toxic, quality = col("toxic"), col("quality")
    domain = (
        when(toxic == 1, "toxic")
        .when(quality == 0, "low_quality")
        .when((quality == 1) & (toxic == 0), "prose")
    )
    return read_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences. Return one row per segment with its position, checksum and tokens."""
    segments = unpack_sequences(_pack_for_training(docs, tokenizer_dir))
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences. Return one row per sequence, padded with ``n_padding`` end tokens."""
    return pad_sequences(
        _pack_for_training(docs, tokenizer_dir), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )


def _pack_for_training(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return pack_documents(
        docs,
        tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
