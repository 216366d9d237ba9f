"""Remove long substrings that occur more than once in a corpus, using a depth-limited suffix sort.

The goal is that of Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022.
Suffixes are sorted only by their first ``min_bytes`` bytes, their *window*, with an MSD radix sort.
The groups that are still tied at that depth are the repeated windows.

Shuffling one row per suffix would multiply the data volume, so the job works as follows:

1. A window's first digit is its *anchor* (minimizer), the minimum hash of its shorter substrings.
   Equal windows have equal anchors, and long runs of adjacent windows share one. Each run, a
   *segment*, becomes one row. Segments whose anchor occurs nowhere else are dropped.
2. Segments with the same 128-bit digest are exact duplicates and are reduced to one representative.
3. The remaining segments are joined to their bytes and grouped by anchor. Tasks sort each anchor's
   suffixes.
4. A hot anchor, with too many suffixes for one task, is reprocessed from step 1 with a longer
   anchor. The longest anchor is the window itself, so every group is eventually small.

Repeated word passages are found with the same sort, using word hashes instead of bytes as the
*symbols*. Offsets and lengths are measured in symbols.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillroll.llm import arrays
from tillroll.llm.corpus import deduplicate_by_doc_id, text_or_empty
from tillroll.llm.shared_keys import MESSENGER, RoleAssigner, keep_duplicate_keys
from tillroll.llm.tasks import Batches, Columns, map_batches, slices
from tillroll.operators.joins import bloom_prefilter, salted_join, split_by_bloom_filter
from tillroll.sources.workspace import materialize

MIN_BYTES = 400
MIN_WORDS = 51
BUCKET_SUFFIXES = 1 << 20

_DIGIT_BYTES = _WORD_HASH_BYTES = 8
_IN_WORD = ~arrays.build_byte_mask(arrays.WHITE_SPACE)
# Successive anchor lengths, as fractions of the window.
_ANCHOR_FRACTIONS = (1 / 6, 4 / 5, 1)
# Number of windows hashed or sorted per chunk, and maximum number of windows per segment.
_STEP, _SEGMENT_WINDOWS = 1 << 16, 1 << 10
# Memory overhead of a segment's bytes, expressed as an equivalent number of suffixes.
_SEGMENT_LOAD = 16
_SEGMENT_SCHEMA = (
    "anchor bigint, high bigint, low bigint, doc_id bigint, start int, n_windows int, "
    "recurs boolean, role tinyint"
)
_LOCATION_COLUMNS = ["doc_id", "start", "n_windows"]

# Converts a binary array to a flat array of symbols and its row boundaries.
Reader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def remove_repeated_spans(
    docs_df: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed byte ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also
    occurs elsewhere, in this document or another. All occurrences are removed, including
    overlapping ones, so no tie-breaking is needed. A span boundary may fall inside a multi-byte
    character. Nothing is removed from null, empty or shorter texts, and long texts are searched in
    full. Rows are deduplicated with ``deduplicate_by_doc_id``. A task sorts at most about
    ``bucket_suffixes`` suffixes at a time, which doesn't affect the result. Other columns are
    ignored, and an empty input returns no rows.
    """
    if min_bytes < _DIGIT_BYTES:
        raise ValueError(f"min_bytes must be at least {_DIGIT_BYTES}")
    texts_df = _prepare_utf8_texts(docs_df)
    spans_df = _find_repeated_spans(
        texts_df, arrays.flat_bytes, 1, min_bytes, bucket_suffixes
    )
    covered_df = spans_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("covered")
    )
    covered_df = materialize(covered_df, "covered")
    candidates_df, unmatched_df = split_by_bloom_filter(
        texts_df, covered_df, ["doc_id"]
    )
    combined_df = candidates_df.join(covered_df, "doc_id", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start int, end int>>, kept binary"
    return map_batches(combined_df, _remove_covered_bytes, schema)


def find_repeated_passages(
    docs_df: DataFrame,
    min_words: int = MIN_WORDS,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of each merged word range of repeated passages.

    A passage is a sequence of ``min_words`` words, of any byte length, that also occurs elsewhere,
    in this document or another. Words are split on ASCII whitespace, so spacing and line breaks
    don't matter, and are compared by a 64-bit hash. Word offsets are zero-based and ``end`` is
    exclusive. Documents without a repeated passage produce no rows. All other behaviour matches
    ``remove_repeated_spans``.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    spans_df = _find_repeated_spans(
        _prepare_utf8_texts(docs_df),
        _hash_words,
        _WORD_HASH_BYTES,
        min_words,
        bucket_suffixes,
    )
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn("after_gap", F.col("start") > prev_max_end)
    numbered_df = flagged_df.withColumn(
        "stretch", F.count_if("after_gap").over(window_spec)
    )
    bound_aggs = F.min("start").alias("start"), F.max("end").alias("end")
    return numbered_df.groupBy("doc_id", "stretch").agg(*bound_aggs).drop("stretch")


def _prepare_utf8_texts(docs_df: DataFrame) -> DataFrame:
    return deduplicate_by_doc_id(docs_df.select("doc_id", "text")).select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("data")
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = arrays.flat_bytes(texts)
    words = arrays.split_words(data, bounds, arrays.translate(data, _IN_WORD))
    encoded = words.values.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, arrays.to_pylist(encoded.dictionary)), np.uint64
    )
    return hashes[encoded.indices.to_numpy()], words.bounds


def _unpack_symbols(width: int, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = arrays.flat_bytes(segments)
    return data.view(f"u{width}"), bounds // width


def _compute_radix_digits(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the eight-byte digit starting at each symbol and the number of symbols per digit."""
    return (
        arrays.sliding_uint64(data.view(np.uint8))[:: data.itemsize],
        _DIGIT_BYTES // data.itemsize,
    )


def _find_repeated_spans(
    texts: DataFrame, read: Reader, width: int, window: int, bucket_suffixes: int
) -> DataFrame:
    """Return possibly overlapping spans of repeated windows. ``width`` is bytes per symbol."""
    anchor_sizes = sorted(
        {
            max(_DIGIT_BYTES // width, int(window * fraction))
            for fraction in _ANCHOR_FRACTIONS
        }
    )
    # ``last`` is an upper bound on window start offsets, as a text has no more symbols than bytes.
    fragments_df = texts.withColumns(
        {"start": F.lit(0), "last": F.length("data") - window}
    )
    repeats_df = _find_repeated_windows(
        fragments_df, read, width, anchor_sizes, bucket_suffixes
    )
    end = F.col("start") + F.col("n_windows") + window - 1
    return repeats_df.select("doc_id", "start", end.alias("end"))


def _find_repeated_windows(
    fragments_df: DataFrame,
    read: Reader,
    width: int,
    anchor_sizes: Sequence[int],
    bucket_suffixes: int,
) -> DataFrame:
    """Find runs of repeated windows in text fragments. The last anchor size is the window size."""
    (anchor_size, *remaining_sizes), window = anchor_sizes, anchor_sizes[-1]
    # Segment boundaries depend on row order, so sort to make task retries deterministic.
    sorted_df = fragments_df.sortWithinPartitions("doc_id", "start")
    segments_df = map_batches(
        sorted_df, partial(_build_segments, read, window, anchor_size), _SEGMENT_SCHEMA
    )
    shared_df = materialize(
        keep_duplicate_keys(segments_df, "anchor", "doc_id"), "segments"
    )

    content_keys = ["anchor", "high", "low"]
    first_aggs = [F.first(name).alias(name) for name in (*_LOCATION_COLUMNS, "recurs")]
    distinct_df = shared_df.groupBy(*content_keys).agg(
        F.count("*").alias("copies"), *first_aggs
    )
    distinct_df = materialize(distinct_df, "distinct-segments")
    duplicate_keys_df = distinct_df.filter("copies > 1").select(*content_keys)
    duplicates_df = salted_join(
        shared_df, duplicate_keys_df, content_keys, _LOCATION_COLUMNS, "left_semi"
    ).select(*_LOCATION_COLUMNS)

    anchor_repeats = (F.count("*") > 1) | F.max("recurs")
    too_large = F.sum(F.col("n_windows") + _SEGMENT_LOAD) > bucket_suffixes
    buckets_df = distinct_df.groupBy("anchor").agg(
        (anchor_repeats & (F.min("copies") == 1)).alias("is_open"),
        (too_large & F.lit(bool(remaining_sizes))).alias("is_hot"),
    )
    buckets_df = materialize(buckets_df.filter("is_open"), "buckets")
    candidates_df = salted_join(
        distinct_df, buckets_df, ["anchor"], _LOCATION_COLUMNS
    ).select("anchor", "is_hot", *_LOCATION_COLUMNS)
    segment_data_df = materialize(
        _join_segment_data(
            materialize(candidates_df, "wanted"), fragments_df, read, window
        ),
        "filled",
    )

    segment_list = F.collect_list(F.struct("doc_id", "start", "data")).alias("segments")
    grouped_df = (
        segment_data_df.filter(~F.col("is_hot")).groupBy("anchor").agg(segment_list)
    )
    schema = "doc_id bigint, start int, n_windows int"
    repeats_df = duplicates_df.union(
        map_batches(grouped_df, partial(_sort_buckets, width, window), schema)
    )
    if buckets_df.filter("is_hot").isEmpty():
        return repeats_df
    last_start = F.col("start") + (F.length("data") / width).cast("int") - window
    hot_df = segment_data_df.filter("is_hot").select(
        "doc_id", "start", "data", last_start.alias("last")
    )
    read_packed = partial(_unpack_symbols, width)
    return repeats_df.union(
        _find_repeated_windows(
            hot_df, read_packed, width, remaining_sizes, bucket_suffixes
        )
    )


def _join_segment_data(
    candidates_df: DataFrame, fragments_df: DataFrame, read: Reader, window: int
) -> DataFrame:
    """Add ``data`` to each candidate segment. Each text is shuffled once for all its segments."""

    def extract_segment_data(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches, "data"):
            data, bounds = read(batch["data"])
            segments = batch["wanted"].flatten()
            row_indices = arrays.get_parent_indices(
                arrays.get_list_offsets(batch["wanted"])
            )
            offsets = (
                segments.field("start").to_numpy()
                - batch["start"].to_numpy()[row_indices]
            )
            starts = bounds[row_indices] + offsets
            window_counts = segments.field("n_windows").to_numpy()
            spans = zip(starts.tolist(), (starts + window_counts + window - 1).tolist())
            yield {
                name: segments.field(name) for name in ("anchor", "is_hot", "start")
            } | {
                "doc_id": batch["doc_id"].take(row_indices),
                "data": [data[start:end].tobytes() for start, end in spans],
            }

    segment_struct = F.struct("anchor", "is_hot", "start", "n_windows")
    doc_segments_df = candidates_df.groupBy("doc_id").agg(
        F.collect_list(segment_struct).alias("wanted")
    )
    prefiltered_df = bloom_prefilter(fragments_df, candidates_df, ["doc_id"])
    segments_in_range = F.filter(
        "wanted",
        lambda segment: segment["start"].between(F.col("start"), F.col("last")),
    )
    joined_df = prefiltered_df.join(doc_segments_df, "doc_id").withColumn(
        "wanted", segments_in_range
    )
    schema = "doc_id bigint, anchor bigint, is_hot boolean, start int, data binary"
    return map_batches(joined_df, extract_segment_data, schema)


def _build_segments(
    read: Reader, window: int, anchor_size: int, batches: Batches
) -> Iterator[Columns]:
    assign_roles = RoleAssigner()
    for batch in slices(batches, "data"):
        data, bounds = read(batch["data"])
        chunk_starts = range(0, len(data) - window + 1, _STEP)
        if not chunk_starts:
            continue
        chunk_runs = [
            _find_anchor_runs(data, bounds, chunk_start, window, anchor_size)
            for chunk_start in chunk_starts
        ]
        anchors, starts, window_counts, recurs = map(np.concatenate, zip(*chunk_runs))
        view, ends = memoryview(data), starts + window_counts + window - 1
        digests = [
            xxh3_128_digest(view[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        row_indices = np.searchsorted(bounds, starts, "right") - 1
        yield {
            "anchor": anchors,
            "high": high,
            "low": low,
            "doc_id": batch["doc_id"].take(row_indices),
            "start": batch["start"].to_numpy()[row_indices]
            + starts
            - bounds[row_indices],
            "n_windows": window_counts,
            "recurs": recurs,
            "role": np.maximum(assign_roles(anchors), recurs * MESSENGER),
        }


def _find_anchor_runs(
    data: np.ndarray,
    bounds: np.ndarray,
    chunk_start: int,
    window: int,
    anchor_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's anchor, start and window count for a chunk of ``_STEP`` windows.

    The last array flags segments whose anchor recurs within the segment. Only those can contain
    two equal windows.
    """
    digits, span = _compute_radix_digits(
        data[chunk_start : chunk_start + _STEP + window - 1]
    )
    hashes = arrays.mix64(digits[: len(digits) - span + 1])
    while span < anchor_size:
        shift = min(span, anchor_size - span)
        mixed_hashes = hashes ^ (hashes >> 31)
        hashes = mixed_hashes[:-shift] * arrays.GOLDEN_RATIO_64 + hashes[shift:]
        span = span + shift
    anchors = hashes = hashes.view(np.int64)
    span = 1
    hashes_per_window = window - anchor_size + 1
    while span < hashes_per_window:
        shift = min(span, hashes_per_window - span)
        anchors = np.minimum(anchors[:-shift], anchors[shift:])
        span = span + shift

    # Split segments where the anchor changes and where windows start or stop spanning two texts.
    local_bounds = (
        bounds[
            slice(*np.searchsorted(bounds, [chunk_start, chunk_start + _STEP + window]))
        ]
        - chunk_start
    )
    split_points = np.concatenate([local_bounds, local_bounds - window + 1])
    is_start = arrays.changes(anchors)
    is_start[split_points[(split_points >= 0) & (split_points < len(anchors))]] = True
    starts = np.flatnonzero(is_start)
    segments_per_run = -(-np.diff(starts, append=len(anchors)) // _SEGMENT_WINDOWS)
    starts = (
        np.repeat(starts, segments_per_run)
        + arrays.concat_ranges(0, segments_per_run) * _SEGMENT_WINDOWS
    )

    ends_with_anchor = hashes[hashes_per_window - 1 :] == anchors
    ends_with_anchor[starts] = False
    window_counts = np.diff(starts, append=len(anchors))
    recurs = np.logical_or.reduceat(ends_with_anchor, starts)
    in_bounds = (
        bounds[np.searchsorted(bounds, chunk_start + starts, "right")]
        >= chunk_start + starts + window
    )
    return (
        anchors[starts[in_bounds]],
        chunk_start + starts[in_bounds],
        window_counts[in_bounds],
        recurs[in_bounds],
    )


def _sort_buckets(width: int, window: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        segment_lists = batch["segments"]
        _, all_bounds = _unpack_symbols(width, segment_lists.flatten().field("data"))
        bucket_sizes = np.diff(all_bounds[arrays.get_list_offsets(segment_lists)])
        for chunk in arrays.chunk_by_size(bucket_sizes, 2 * _STEP):
            segments = segment_lists[chunk].flatten()
            data, bounds = _unpack_symbols(width, segments.field("data"))
            window_counts = np.diff(bounds) - window + 1
            bucket_ids = arrays.get_parent_indices(
                arrays.get_list_offsets(segment_lists[chunk])
            )
            suffixes = arrays.concat_ranges(bounds[:-1], window_counts)
            is_repeated = np.zeros(len(data), bool)
            is_repeated[
                find_matching_suffixes(
                    data, suffixes, np.repeat(bucket_ids, window_counts), window
                )
            ] = True
            starts, ends = arrays.runs(is_repeated, bounds)
            row_indices = np.searchsorted(bounds, starts, "right") - 1
            yield {
                "doc_id": segments.field("doc_id").take(row_indices),
                "start": segments.field("start").to_numpy()[row_indices]
                + starts
                - bounds[row_indices],
                "n_windows": ends - starts,
            }


def find_matching_suffixes(
    data: np.ndarray, suffixes: np.ndarray, bucket_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``suffixes`` whose first ``depth`` symbols match another suffix in their bucket.

    Each radix pass sorts the groups by their next eight bytes and drops singleton groups.
    A group whose members all have the same digit is already sorted.
    """
    (all_digits, symbols_per_digit), is_group_start = _compute_radix_digits(
        data
    ), arrays.changes(bucket_ids)
    suffixes = suffixes.copy()
    for offset in [
        *range(0, depth - symbols_per_digit, symbols_per_digit),
        depth - symbols_per_digit,
    ]:
        digits = all_digits[offset:][suffixes]
        split_points = np.flatnonzero(arrays.changes(digits) & ~is_group_start)
        if offset and not len(split_points):
            continue
        group_bounds = np.append(np.flatnonzero(is_group_start), len(suffixes))
        groups_to_sort = arrays.sorted_distinct(
            np.searchsorted(group_bounds, split_points) - 1
        )
        sizes = group_bounds[groups_to_sort + 1] - group_bounds[groups_to_sort]
        indices = arrays.concat_ranges(group_bounds[groups_to_sort], sizes)
        sorted_indices = indices[
            np.lexsort((digits[indices].byteswap(), np.repeat(groups_to_sort, sizes)))
        ]
        suffixes[indices] = suffixes[sorted_indices]
        is_group_start[indices] |= arrays.changes(digits[sorted_indices])
        has_match = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[has_match]
        is_group_start = is_group_start[has_match]
    return suffixes


def _remove_covered_bytes(batches: Batches) -> Iterator[Columns]:
    for batch in slices(batches, "data"):
        data, bounds = arrays.flat_bytes(batch["data"])
        covered = batch["covered"].flatten()
        doc_offsets = bounds[
            arrays.get_parent_indices(arrays.get_list_offsets(batch["covered"]))
        ]
        covered_starts, covered_ends = (
            doc_offsets + covered.field(name).to_numpy() for name in ("start", "end")
        )
        is_removed = np.zeros(len(data), bool)
        for start, end in zip(covered_starts.tolist(), covered_ends.tolist()):
            is_removed[start:end] = True

        starts, ends = arrays.runs(is_removed, bounds)
        span_bounds = np.searchsorted(starts, bounds)
        doc_offsets = bounds[arrays.get_parent_indices(span_bounds)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        kept_bounds = bounds - arrays.lengths_to_offsets(ends - starts)[span_bounds]
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(bounds),
            "spans": pa.LargeListArray.from_arrays(span_bounds, spans),
            "kept": arrays.to_binary_array(data[~is_removed], kept_bounds),
        }
