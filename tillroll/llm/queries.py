"""Queries that run each operator with production settings on a full table in a data directory.

The operators return texts, spans and ids. These queries summarize them as counts and digests, one
row per document or page, which are retained to audit a corpus or to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, quality, secrets, urls
from tillroll.llm.corpus import read_corpus
from tillroll.llm.decontamination import find_leaks, split_questions_and_answers
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.minhash import Similarity
from tillroll.llm.near_duplicates import find_duplicate_clusters
from tillroll.llm.repeated_spans import find_repeated_passages, remove_repeated_spans
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.tokenizing import LibraryTokenizer, vocabulary_path
from tillroll.sources.workspace import new_folder_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
EXPORT_TOKENIZER = "word_bpe_49k.json"
TRAINING_RANKS = "byte_bpe_multi_50k.tiktoken"

URL_LIST = (
    urls.UrlListEntry(urls.ALLOW, "com"),
    urls.UrlListEntry(urls.BLOCK, "example.com", "/en/"),
    urls.UrlListEntry(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlListEntry(urls.BLOCK, "net", "/es/"),
    urls.UrlListEntry(urls.BLOCK, "net", "/fr/"),
)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    cache: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than ``limit`` tokens.

    Pass a ``cache`` directory so that later runs tokenize only new texts.
    """
    counts_df = count_tokens(
        read_corpus(spark, data_dir),
        LibraryTokenizer.from_file(tokenizer or vocabulary_path(COUNTING_TOKENIZER)),
        cache or new_folder_path(spark, "token-counts"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, ranks: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    vocabulary = byte_bpe.Ranks.from_file(ranks or vocabulary_path(TRAINING_RANKS))
    return byte_bpe.encode_texts(
        read_corpus(spark, data_dir), vocabulary, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basic quality metrics per document.

    ``base_failed`` flags documents that are too short or repetitive, and ``kept`` flags those that
    no rule rejects.
    """
    docs_df = read_corpus(spark, data_dir)
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    too_short = F.col("n_words") < quality.MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return quality.evaluate_quality(
        docs_df, quality.order_rules(docs_df), metrics
    ).select(
        "doc_id",
        *metrics,
        (too_short | too_repetitive).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    output: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to compressed token files, then read them back and summarize each."""
    output_dir = output or new_folder_path(spark, "token-files")
    model = LibraryTokenizer.from_file(tokenizer or vocabulary_path(EXPORT_TOKENIZER))
    write_token_files(read_corpus(spark, data_dir), output_dir, model, end_id)
    exported_df = read_token_files(spark, output_dir)
    return exported_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license phrases, notice labels and highest containment score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by two-word shingles and flag the document kept from each cluster."""
    clusters_df = find_duplicate_clusters(
        read_corpus(spark, data_dir), Similarity(shingle_words=2)
    )
    return clusters_df.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per pattern and all spans, including the tagger's."""
    docs_df = read_corpus(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return secrets.scan_secrets(
        docs_df, secrets.fit_tagger(secrets.inject_synthetic_secrets(docs_df))
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secrets.PATTERNS
        ],
        F.sha2(secrets.format_spans(filter_spans(*secrets.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        secrets.format_spans(F.col("spans")).alias("spans"),
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as part of repeated 400-byte substrings.

    A repeated passage of over 50 words may be too short to be removed. ``n_passage_words`` counts
    the words in all such passages, removed or not, and ``has_repeats`` flags either kind of repeat.
    """
    docs_df = read_corpus(spark, data_dir)
    removal_stats_df = remove_repeated_spans(docs_df).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    n_words = F.sum(F.col("end") - F.col("start")).alias("n_passage_words")
    passages_df = find_repeated_passages(docs_df).groupBy("doc_id").agg(n_words)
    report_df = removal_stats_df.join(passages_df, "doc_id", "left").fillna(
        0, "n_passage_words"
    )
    return report_df.withColumn(
        "has_repeats", (F.col("n_removed") > 0) | (F.col("n_passage_words") > 0)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL list, falling back to learned rules.

    The rules are trained on the list's verdicts. Unlisted pages are labelled from the ``labels``
    row with the same id, where toxic or low quality means blocked.
    """
    pages_df = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    is_bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels_by_page = read_corpus(spark, data_dir, "labels").groupBy(
        F.col("doc_id").alias("page_id")
    )
    page_labels_df = labels_by_page.agg(F.max(is_bad).alias("is_bad"))
    joined_df = urls.apply_url_list(pages_df, URL_LIST).join(
        page_labels_df, "page_id", "left"
    )
    is_blocked = F.coalesce(F.col("verdict") == urls.BLOCK, "is_bad")
    training_df = joined_df.select("url", is_blocked.alias("blocked"))
    return urls.classify_urls(pages_df, URL_LIST, urls.mine_rules(training_df))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the count and ids of the leaked items."""
    docs_df = read_corpus(spark, data_dir)
    leaks_df = find_leaks(
        docs_df, split_questions_and_answers(read_corpus(spark, data_dir, "benchmark"))
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("items")
    doc_leaks_df = leaks_df.groupBy(F.col("doc_id").alias("leaked")).agg(item_ids)
    joined_df = docs_df.select("doc_id").join(
        doc_leaks_df, F.col("doc_id").eqNullSafe(F.col("leaked")), "left"
    )
    return joined_df.select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce(F.array_size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.concat_ws(",", F.col("items").cast("array<string>")).alias("item_ids"),
    )
