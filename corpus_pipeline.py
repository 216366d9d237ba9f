"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage consumes the output of the previous one. Its result is materialized as Parquet in the
cluster's shared folder, so losing an executor never recomputes an earlier stage. All stages except
the last return only the ``documents`` columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontamination, near_duplicates, quality, secrets
from tillroll.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from tillroll.llm.queries import TRAINING_RANKS
from tillroll.llm.tokenizing import vocabulary_path
from tillroll.sources.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule. Null and empty texts are rejected as too short."""
    evaluated_df = quality.evaluate_quality(
        docs, quality.order_rules(docs), carry=DOCUMENT_COLUMNS
    )
    return evaluated_df.filter(F.col("rejected_by").isNull()).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest id per cluster.

    Texts with no words are all kept. Rows with a null id are dropped, and rows that share an id
    are deduplicated.
    """
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, along with any rows that share their id."""
    items_df = decontamination.split_questions_and_answers(
        read_corpus(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs.select(*DOCUMENT_COLUMNS), items_df)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. All rows are kept; those without secrets are unchanged."""
    tagger = secrets.fit_tagger(secrets.inject_synthetic_secrets(docs))
    redacted_df = secrets.redact_secrets(docs, tagger, carry=DOCUMENT_COLUMNS)
    n_chars = F.when(F.col("had_secrets"), F.length("text")).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into packed ``ids``, with SHA-256 digests of the ids and decoded bytes."""
    ranks = byte_bpe.Ranks.from_file(vocabulary_path(TRAINING_RANKS))
    return byte_bpe.encode_texts(docs, ranks, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
