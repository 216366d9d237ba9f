"""Detect benchmark leaks in training documents with BM25 retrieval and exact n-gram verification.

An item has leaked if enough of its question, its answer or both combined appears in a document as
word n-grams. Each of the three is an entry in an inverted index, keyed by its n-grams with the BM25
weight of the words they cover, and every document is a query. An entry's threshold is the minimum
total word weight of any possible leak, so retrieval never misses a match that verification accepts.

The documents are never shuffled. The index is broadcast in shards of a bounded number of words. A
benchmark that spans multiple shards requires one scan of the documents per shard.
"""

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.corpus import create_literal_df, text_or_empty
from tillroll.llm.tasks import Batches, Columns, map_batches, slices
from tillroll.llm.wand import BlockMaxIndex
from tillroll.operators.joins import exclude_keys, lookup_join
from tillroll.sources.workspace import materialize

# An index has about two postings per word.
SHARD_WORDS = 1_000_000

_K1, _B = 1.2, 0.75
_SCORE_SCALE = 1_000_000
_WORD_BYTE_MASK = arrays.build_byte_mask(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
# Half-open code point ranges of scripts written without spaces: Thai and Lao, Tibetan, Myanmar;
# Khmer; kana; Han; Han compatibility forms; half-width kana; supplementary Han.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x10A0),
        (0x1780, 0x1800),
        (0x3040, 0x3100),
        (0x3400, 0xA000),
        (0xF900, 0xFB00),
        (0xFF66, 0xFFA0),
        (0x20000, 0x40000),
    ]
)
# Half-open code point ranges of three-byte UTF-8 punctuation: general, East Asian and full-width.
_UNICODE_PUNCTUATION_RANGES = np.ravel(
    [
        (0x2000, 0x2040),
        (0x3000, 0x3040),
        (0xFF01, 0xFF10),
        (0xFF1A, 0xFF21),
        (0xFF3B, 0xFF41),
        (0xFF5B, 0xFF66),
    ]
)
_LEAK_SCHEMA = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
# Patterns that mark the end of an item's question, in priority order.
_QUESTION_END_PATTERNS = [
    re.compile(p) for p in (r"(?i)\banswer\s*:", r"\?(?=\s+\S)", r"[.!](?=\s+\S)")
]


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    An item's word overlaps if it is part of an n-gram of ``run_words`` words that also appears
    anywhere in the document. The item has leaked if, in its question, its answer or both combined,
    the overlap ratio reaches ``min_overlap`` and at least ``min_words`` words overlap. Shorter
    matches are indistinguishable from chance. An excerpt of a long item is also a leak, regardless
    of the ratio, once ``excerpt_words`` words overlap. An item with fewer than ``min_words`` words
    has leaked if it appears in full and its words total at least ``min_chars`` characters. In
    scripts without spaces, such as Chinese, each character counts as a word.
    """

    min_overlap: float = 0.6
    run_words: int = 4
    min_words: int = 8
    excerpt_words: int = 25
    min_chars: int = 20


def split_questions_and_answers(benchmark_df: DataFrame) -> DataFrame:
    """Split each benchmark item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The answer follows the last "Answer:", falling back to the last question mark and then to the
    last sentence boundary. A single-sentence text becomes a question with an empty answer.
    """

    def find_question_end(text: str) -> int:
        ends_by_pattern = (
            [match.end() for match in pattern.finditer(text)]
            for pattern in _QUESTION_END_PATTERNS
        )
        return next((ends[-1] for ends in ends_by_pattern if ends), len(text))

    def split_items(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches, "text"):
            splits = [
                (text, find_question_end(text)) for text in batch["text"].to_pylist()
            ]
            yield {
                "item_id": batch["item_id"],
                "question": [text[:end] for text, end in splits],
                "answer": [text[end:] for text, end in splits],
            }

    texts_df = benchmark_df.select("item_id", text_or_empty().alias("text"))
    return map_batches(
        texts_df, split_items, "item_id bigint, question string, answer string"
    )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row for each row of ``docs_df`` and each benchmark item that leaked into it.

    The columns are ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``.
    The score is the fraction of the item's own BM25 score contributed by the overlapping words. The
    overlap is null for a question or answer with no words. Case and punctuation are ignored. Null
    or empty texts and items match nothing, and long ones are not truncated. Thresholds are
    inclusive. Duplicate rows and rows with a null id are treated like any other. Other columns are
    ignored, and empty input returns no rows.
    """
    spark = docs_df.sparkSession
    sanitized_df = items_df.select(
        "item_id", *[text_or_empty(c).alias(c) for c in ("question", "answer")]
    )
    tokenized_df = map_batches(
        sanitized_df,
        _tokenize_items,
        "item_id bigint, words array<string>, n_question int",
    )
    has_min_words = F.size("words") >= max(criteria.min_words, 1)
    has_min_chars = F.length(F.array_join("words", "")) >= max(criteria.min_chars, 1)
    eligible_df = tokenized_df.filter(has_min_words | has_min_chars)
    keyed_df = materialize(
        eligible_df.withColumn("item", F.monotonically_increasing_id()), "items"
    )
    total_words, n_items = keyed_df.agg(F.sum(F.size("words")), F.count("*")).first()
    leaks_df = create_literal_df(spark, [], _LEAK_SCHEMA)
    if not total_words:
        return leaks_df

    weighted_df = materialize(
        _add_bm25_weights(keyed_df, n_items, total_words / n_items), "weighted-items"
    )
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    n_shards = math.ceil(total_words / shard_words)
    for shard_id in range(n_shards):
        in_shard = F.pmod(F.xxhash64("item"), F.lit(n_shards)) == shard_id
        shard = _Shard(weighted_df.filter(in_shard).toArrow(), criteria)
        if shard.table.num_rows:
            search_fn = partial(_search_shard, spark.sparkContext.broadcast(shard))
            leaks_df = leaks_df.union(map_batches(texts_df, search_fn, _LEAK_SCHEMA))
    return leaks_df


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    Rows with the same ``doc_id``, including null, are kept or dropped together.
    """
    return exclude_keys(docs_df, find_leaks(docs_df, items_df, criteria), "doc_id")


def _words(texts: pa.Array) -> arrays.Words:
    """Split texts into lowercase alphanumeric words, with one word per character in unspaced scripts.

    Outside ASCII, only common punctuation acts as a delimiter.
    """
    data, offsets = arrays.flat_bytes(pc.utf8_lower(texts))
    word_mask = arrays.translate(data, _WORD_BYTE_MASK)
    # Treat U+0080 to U+00BF as delimiters.
    word_mask[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    char_starts = np.flatnonzero(data >= 0xE0)
    byte_lengths = 3 + (data[char_starts] >= 0xF0)
    code_points = (data[char_starts] & 0x0F).astype(np.int64)
    for byte_idx in (1, 2, 3):
        has_byte = byte_lengths > byte_idx
        code_points[has_byte] = (code_points[has_byte] << 6) | (
            data[char_starts[has_byte] + byte_idx] & 0x3F
        )
    is_punctuation, is_unspaced = (
        np.digitize(code_points, edges) % 2 == 1
        for edges in (_UNICODE_PUNCTUATION_RANGES, _UNSPACED_SCRIPT_RANGES)
    )
    word_mask[char_starts[is_punctuation, None] + np.arange(3)] = False
    boundaries = np.concatenate(
        [offsets, char_starts[is_unspaced], (char_starts + byte_lengths)[is_unspaced]]
    )
    starts, ends = arrays.runs(word_mask, boundaries)
    return arrays.Words(
        arrays.extract_spans(data, starts, ends), np.searchsorted(starts, offsets)
    )


def _tokenize_items(batches: Batches) -> Iterator[Columns]:
    for batch in slices(batches, "question"):
        item_words = _words(
            pc.binary_join_element_wise(batch["question"], batch["answer"], " ")
        )
        yield {
            "item_id": batch["item_id"],
            "words": pa.LargeListArray.from_arrays(
                item_words.bounds, item_words.values
            ),
            "n_question": np.diff(_words(batch["question"]).bounds),
        }


def _add_bm25_weights(
    items_df: DataFrame, n_items: int, mean_length: float
) -> DataFrame:
    """Add per-word BM25 ``weights``, normalized per item and scaled by ``_SCORE_SCALE``.

    The weight of a repeated word is split evenly across its occurrences.
    """
    words_df = items_df.select("item", F.posexplode("words").alias("position", "term"))
    postings_df = words_df.groupBy("item", "term").agg(
        F.collect_list("position").alias("positions")
    )
    idf = F.log1p((n_items - F.count("*") + 0.5) / (F.count("*") + 0.5))
    with_idf_df = lookup_join(
        postings_df, postings_df.groupBy("term").agg(idf.alias("idf")), ["term"]
    )

    item_window = Window.partitionBy("item")
    tf = F.size("positions")
    length_norm = _K1 * (1 - _B + _B * F.sum(tf).over(item_window) / mean_length)
    scored_df = with_idf_df.withColumn(
        "bm25", F.col("idf") * tf * (_K1 + 1) / (tf + length_norm)
    )
    scaled_weight = F.ceil(
        F.round(F.col("bm25") / tf / F.sum("bm25").over(item_window) * _SCORE_SCALE, 3)
    )
    weighted_df = scored_df.withColumn("weight", F.greatest(scaled_weight, F.lit(1)))
    exploded_df = weighted_df.select(
        "item", "weight", F.explode("positions").alias("position")
    )
    weights = F.sort_array(F.collect_list(F.struct("position", "weight")))["weight"]
    return items_df.join(
        exploded_df.groupBy("item").agg(weights.alias("weights")), "item"
    )


@dataclass
class _Item:
    """A benchmark item's term ids, word weights and leak criteria."""

    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray
    n_question: int
    criteria: LeakCriteria

    @property
    def run_words(self) -> int:
        """The n-gram size. A short item is a single n-gram, so it must match in full."""
        n_words = len(self.terms)
        return (
            n_words
            if n_words < self.criteria.min_words
            else min(self.criteria.run_words, n_words)
        )

    @property
    def runs(self) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(self.terms, self.run_words)

    def parts(self) -> Iterator[tuple[slice, int]]:
        """Yield the slice and required overlap in words for the question, answer and full item.

        Parts too short to qualify as a leak are skipped.
        """
        n_words, criteria = len(self.terms), self.criteria
        for start, end in {
            (0, self.n_question),
            (self.n_question, n_words),
            (0, n_words),
        }:
            min_by_ratio = math.ceil(round(criteria.min_overlap * (end - start), 9))
            n_required = max(
                min(min_by_ratio, criteria.excerpt_words),
                min(criteria.min_words, n_words),
                1,
            )
            if n_required <= end - start:
                yield slice(start, end), n_required

    def entries(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each part's n-gram hashes and weights. Any leak scores at least ``_SCORE_SCALE``.

        A leak's n-grams cover at least ``n_required`` words, so the sum of the ``n_required`` lowest
        word weights is a lower bound on its weight. Weights are normalized by it and rounded up.
        """
        hashes, inverse_indices = np.unique(
            _hash_ngrams(self.runs), return_inverse=True
        )
        for part, n_required in self.parts():
            part_weights = np.zeros_like(self.weights)
            part_weights[part] = self.weights[part]
            ngram_weights = np.convolve(
                part_weights, np.ones(self.run_words, np.int64), "valid"
            )
            weights = np.bincount(inverse_indices, ngram_weights).astype(np.int64)
            min_leak_weight = np.sort(part_weights[part])[:n_required].sum()
            yield hashes[weights > 0], -(
                -weights[weights > 0] * _SCORE_SCALE // min_leak_weight
            )

    def verify(self, doc_ngrams: set[tuple[int, ...]]) -> Columns | None:
        """Return the leak metrics if ``doc_ngrams`` meet the leak criteria, otherwise None."""
        overlap_mask = np.zeros(len(self.terms), bool)
        for start, ngram in enumerate(self.runs.tolist()):
            if tuple(ngram) in doc_ngrams:
                overlap_mask[start : start + len(ngram)] = True
        if not any(
            overlap_mask[part].sum() >= n_required for part, n_required in self.parts()
        ):
            return None
        question_mask, answer_mask = np.split(overlap_mask, [self.n_question])
        return {
            "item_id": self.item_id,
            "score": float(self.weights[overlap_mask].sum() / self.weights.sum()),
            "question_overlap": (
                float(question_mask.mean()) if len(question_mask) else None
            ),
            "answer_overlap": float(answer_mask.mean()) if len(answer_mask) else None,
        }


@dataclass
class _Shard:
    """A shard of weighted benchmark items. Each worker builds the index lazily."""

    table: pa.Table
    criteria: LeakCriteria

    @cached_property
    def vocabulary(self) -> pa.Array:
        return pc.list_flatten(self.table["words"]).unique().cast(pa.large_binary())

    @cached_property
    def items(self) -> list[_Item]:
        words, weights = (
            self.table[col_name].combine_chunks() for col_name in ("words", "weights")
        )
        split_indices = arrays.get_list_offsets(words)[1:-1]
        columns = (
            self.table["item_id"].to_pylist(),
            np.split(self.terms(words.flatten()), split_indices),
            np.split(weights.flatten().to_numpy(), split_indices),
            self.table["n_question"].to_pylist(),
        )
        return [_Item(*row, self.criteria) for row in zip(*columns)]

    @cached_property
    def run_lengths(self) -> set[int]:
        return {item.run_words for item in self.items}

    @cached_property
    def index(self) -> tuple[BlockMaxIndex, np.ndarray, tuple[int, ...]]:
        """The inverted index, the sorted n-gram hashes used as its terms, and each entry's item row."""
        entries = (
            (row, *entry)
            for row, item in enumerate(self.items)
            for entry in item.entries()
        )
        item_rows, hashes, weights = zip(*entries)
        indexed_hashes, ngram_ids = np.unique(
            np.concatenate(hashes), return_inverse=True
        )
        entry_ids = np.repeat(np.arange(len(item_rows)), list(map(len, hashes)))
        return (
            BlockMaxIndex(ngram_ids, entry_ids, np.concatenate(weights)),
            indexed_hashes,
            item_rows,
        )

    def terms(self, words: pa.Array) -> np.ndarray:
        """Map words to term ids, using -1 for out-of-vocabulary words."""
        term_ids = pc.index_in(words.cast(pa.large_binary()), self.vocabulary)
        return term_ids.fill_null(-1).to_numpy().astype(np.int64)


def _search_shard(broadcast: Broadcast, batches: Batches) -> Iterator[Columns]:
    shard = broadcast.value
    index, indexed_hashes, item_rows = shard.index
    for batch in slices(batches, "text"):
        words = _words(batch["text"])
        term_ids = shard.terms(words.values)
        matches = np.hstack(
            [
                _find_matching_ngrams(term_ids, words.bounds, n, indexed_hashes)
                for n in shard.run_lengths
            ]
        )
        doc_indices, starts, ends, ngram_ids = matches[:, np.argsort(matches[0])]
        query_docs, query_terms = np.divmod(
            arrays.sorted_distinct(doc_indices * len(indexed_hashes) + ngram_ids),
            len(indexed_hashes),
        )
        query_starts = np.flatnonzero(arrays.changes(query_docs))
        candidates = index.search(
            query_terms, np.append(query_starts, len(query_terms)), _SCORE_SCALE
        )

        leaks = []
        for query_idx, hits in groupby(candidates, itemgetter(0)):
            doc_idx = query_docs[query_starts[query_idx]]
            doc_slice = slice(*np.searchsorted(doc_indices, [doc_idx, doc_idx + 1]))
            doc_ngrams = {
                tuple(term_ids[slice(*span)].tolist())
                for span in zip(starts[doc_slice], ends[doc_slice])
            }
            for row in {item_rows[entry_id] for _, entry_id, _ in hits}:
                if leak := shard.items[row].verify(doc_ngrams):
                    leaks.append({"doc_id": batch["doc_id"][doc_idx].as_py(), **leak})
        if leaks:
            yield pa.RecordBatch.from_pylist(leaks)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of term ids. Collisions only add candidates, which are verified afterwards."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for term_ids in ngrams.T:
        hashes = arrays.mix64(
            hashes + arrays.GOLDEN_RATIO_64 + term_ids.astype(np.uint64)
        )
    return hashes


def _find_matching_ngrams(
    term_ids: np.ndarray,
    offsets: np.ndarray,
    ngram_size: int,
    indexed_hashes: np.ndarray,
) -> np.ndarray:
    """Return the document index, start, end and n-gram id of each match in ``indexed_hashes``."""
    run_starts, run_ends = arrays.runs(term_ids >= 0, offsets)
    starts = arrays.concat_ranges(
        run_starts, np.maximum(run_ends - run_starts - ngram_size + 1, 0)
    )
    hashes = _hash_ngrams(term_ids[starts[:, None] + np.arange(ngram_size)])
    ngram_ids = np.searchsorted(indexed_hashes, hashes)
    is_match = indexed_hashes.take(ngram_ids, mode="clip") == hashes
    starts = starts[is_match]
    ngram_ids = ngram_ids[is_match]
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    return np.array([doc_indices, starts, starts + ngram_size, ngram_ids])
