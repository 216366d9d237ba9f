"""Count tokens with a cache keyed by digest, so that each distinct text is encoded only once.

The cache is an append-only Parquet directory of (tokenizer digest, content digest, count).
Duplicate entries from concurrent jobs are harmless, and an interrupted job leaves only valid ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import text_or_empty
from tillroll.llm.tasks import map_texts
from tillroll.llm.tokenizing import LibraryTokenizer, count_ids
from tillroll.operators.joins import lookup_join, bloom_prefilter, split_by_bloom_filter
from tillroll.sources.files import exists
from tillroll.sources.workspace import materialize

_CACHE_KEY_COLUMNS = ["tokenizer_digest", "content_digest"]
_CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"


def count_tokens(
    docs: DataFrame, tokenizer: LibraryTokenizer, cache_path: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, including duplicates and null ids.

    Only distinct texts missing from ``cache_path`` are encoded, and their counts are appended to
    it. Texts are keyed by their UTF-8 bytes, with null treated as empty (0 tokens). Case and
    whitespace are not normalised, as that would merge texts with different counts. Long texts are
    counted in full. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.sha2("text", 256))
    keyed_docs = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {"tokenizer_digest": F.lit(tokenizer.digest), "content_digest": digest}
    )
    doc_sizes = keyed_docs.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        *_CACHE_KEY_COLUMNS
    )
    doc_sizes = materialize(doc_sizes, "digests")

    cached_counts = (
        read_cache(spark, cache_path, tokenizer) if exists(spark, cache_path) else None
    )
    new_counts = map_texts(
        _get_distinct_cache_misses(keyed_docs, doc_sizes, cached_counts),
        lambda texts: {"n_tokens": count_ids(tokenizer.encode(texts))},
        "n_tokens bigint",
        carry=_CACHE_KEY_COLUMNS,
    )
    new_counts.write.partitionBy("tokenizer_digest").parquet(cache_path, mode="append")

    all_counts = read_cache(spark, cache_path, tokenizer).distinct()
    joined = lookup_join(
        doc_sizes, all_counts, _CACHE_KEY_COLUMNS, "left", spread_by=["doc_id"]
    )
    return joined.select("doc_id", "n_bytes", "n_tokens")


def read_cache(
    spark: SparkSession, cache_path: str, tokenizer: LibraryTokenizer
) -> DataFrame:
    """Read the cached counts for this tokenizer version. Other versions' partitions are pruned."""
    entries = spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)
    return entries.filter(F.col("tokenizer_digest") == tokenizer.digest)


def _get_distinct_cache_misses(
    keyed_docs: DataFrame, digests: DataFrame, cached_counts: DataFrame | None
) -> DataFrame:
    """Return one row of ``keyed_docs`` for each digest missing from ``cached_counts``.

    Bloom filters let cache hits be dropped and unique texts be encoded map-side. Apart from false
    positives, only uncached duplicates are shuffled, and each task deduplicates them first.
    """
    digest_counts = digests.groupBy(*_CACHE_KEY_COLUMNS).count()
    bloom_keys = ["content_digest"]
    if cached_counts is None:
        candidates, unique_misses = split_by_bloom_filter(
            keyed_docs,
            materialize(digest_counts.filter("count > 1"), "copied"),
            bloom_keys,
        )
    else:
        hits = cached_counts.select(*_CACHE_KEY_COLUMNS, F.lit(True).alias("is_hit"))
        digest_counts = materialize(
            digest_counts.join(hits, _CACHE_KEY_COLUMNS, "left"), "digests"
        )
        candidates, unique_misses = split_by_bloom_filter(
            keyed_docs, digest_counts.filter("is_hit OR count > 1"), bloom_keys
        )
        candidates = bloom_prefilter(
            candidates, digest_counts.filter("is_hit IS NULL"), bloom_keys
        )
    deduplicated = candidates.groupBy(*_CACHE_KEY_COLUMNS).agg(
        F.first("text").alias("text")
    )
    misses = (
        deduplicated
        if cached_counts is None
        else deduplicated.join(cached_counts, _CACHE_KEY_COLUMNS, "left_anti")
    )
    return unique_misses.select(*_CACHE_KEY_COLUMNS, "text").union(misses)
