"""Detect credentials in text with regular expressions and a conditional random field (CRF).

The regexes reliably match the most common formats. The CRF assigns each token a BIO (begin, inside,
outside) tag, so it also detects keys and passwords that match no pattern. It is trained on a
bounded sample of labelled rows; scanning takes a single pass with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.corpus import text_or_empty
from tillroll.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf
from tillroll.llm.secret_examples import make_example, extract_non_secret_words
from tillroll.llm.secret_features import (
    N_FEATURES,
    count_layout,
    extract_token_features,
)
from tillroll.llm.tasks import SLICE_BYTES, Batches, Columns, map_batches, map_texts

TRAINING_ROWS = 3_000
PLACEHOLDER = "[SECRET]"
TAGGED = "tagged"

# Maps each kind of secret to its regex and the minimum length of the captured value.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

_SPANS_SCHEMA = "spans array<struct<kind string, start int, end int, value_start int>>"
_EXAMPLES_PER_TEXT, _CARRIER_CHARS = 10, 2_000


def scan_secrets(
    docs: DataFrame, tagger: Crf, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``carry`` columns and secret ``spans``, ordered by start and then kind.

    ``start`` and ``end`` are code point offsets, with ``end`` exclusive. An ``assign`` span includes
    the key name, so ``value_start`` gives the offset of the secret itself. Spans from the tagger
    have the kind ``tagged`` and may coincide with regex matches. Null or empty texts have no spans,
    and long texts are scanned in full. Duplicate rows and rows with a null id are scanned as usual.
    Other columns are ignored, and empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        spans_by_row = _find_secret_spans(texts, tagger)
        return {"spans": [spans_by_row.get(row, []) for row in range(len(texts))]}

    return map_texts(docs, scan_batch, _SPANS_SCHEMA, carry)


def redact_secrets(
    docs: DataFrame, tagger: Crf, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, the redacted ``text``, and a ``had_secrets`` flag.

    Overlapping or adjacent secrets are replaced by a single placeholder. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        spans_by_row = _find_secret_spans(texts, tagger)
        redacted_by_row = {
            row: _redacted(texts[row].as_py(), spans)
            for row, spans in spans_by_row.items()
        }
        return {"_redacted": [redacted_by_row.get(row) for row in range(len(texts))]}

    passthrough_cols = [name for name in carry if name not in ("text", "had_secrets")]
    scanned = map_texts(
        docs, redact_batch, "_redacted string", [*passthrough_cols, "text"]
    )
    text = F.coalesce("_redacted", "text")
    had_secrets = F.col("_redacted").isNotNull()
    return scanned.select(
        *passthrough_cols, text.alias("text"), had_secrets.alias("had_secrets")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def fit_tagger(labelled_df: DataFrame, max_rows: int = TRAINING_ROWS) -> Crf:
    """Fit the CRF on up to ``max_rows`` rows of ``text`` and ``secrets``, an array of (start, end).

    Rows are sampled by text hash, so the result does not depend on row order or partitioning.
    """
    sample = _sample_by_hash(
        labelled_df.select(text_or_empty().alias("text"), "secrets"), max_rows
    )
    texts = pa.array([row.text for row in sample], pa.string())
    tokens = extract_token_features(texts)
    text_offsets = arrays.flat_bytes(texts)[1]
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text_offset, row in zip(text_offsets, sample):
        for span in row.secrets or []:
            byte_span = [
                text_offset + len(row.text[:char_offset].encode())
                for char_offset in span
            ]
            start_token, end_token = np.searchsorted(tokens.starts, byte_span)
            tags[start_token:end_token] = INSIDE
            tags[start_token : min(start_token + 1, end_token)] = BEGIN
    return Crf.fit(tokens.features, tags, tokens.lines, N_FEATURES)


def inject_synthetic_secrets(docs: DataFrame, n_rows: int = TRAINING_ROWS) -> DataFrame:
    """Generate ``n_rows`` labelled rows for :func:`fit_tagger` by injecting synthetic secrets.

    Context words come from the start of a tenth as many texts in ``docs``, which also bounds the
    sample size in bytes. An empty corpus produces only config file examples.
    """
    snippets = docs.select(
        F.substring(text_or_empty(), 1, _CARRIER_CHARS).alias("text")
    )
    sample = _sample_by_hash(snippets, max(1, n_rows // _EXAMPLES_PER_TEXT))
    context_words = [extract_non_secret_words(row.text) for row in sample] or [[]]

    def generate_examples(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            seeds = batch["id"].to_pylist()
            examples = [
                make_example(seed, context_words[seed % len(context_words)])
                for seed in seeds
            ]
            yield {
                "text": [text for text, _ in examples],
                "secrets": [spans for _, spans in examples],
            }

    seeds = docs.sparkSession.range(n_rows, numPartitions=1 + n_rows // 10_000)
    return map_batches(
        seeds,
        generate_examples,
        "text string, secrets array<struct<start int, end int>>",
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect up to ``max_rows`` distinct rows with the lowest ``text`` hashes.

    A prefilter limits the shuffle to about four times that many rows, regardless of task count.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    candidates = df.filter(hash_fraction < 4 * max_rows / max(df.count(), 1)).distinct()
    return candidates.orderBy(hash_fraction, *df.columns).limit(max_rows).collect()


def _find_secret_spans(
    texts: pa.Array, tagger: Crf
) -> dict[int, list[tuple[str, int, int, int]]]:
    """Return secret spans keyed by row index, omitting rows that have none."""
    spans_by_row = defaultdict(list)
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans_by_row[row] += [
                (kind, *m.span(), m.start(1))
                for m in matches
                if len(m[1]) >= min_length
            ]
    for row, start, end in _predict_char_spans(texts, tagger):
        spans_by_row[row].append((TAGGED, start, end, start))
    return {
        row: sorted(spans, key=lambda span: span[1])
        for row, spans in spans_by_row.items()
        if spans
    }


def _predict_char_spans(texts: pa.Array, tagger: Crf) -> Iterator[tuple[int, int, int]]:
    """Yield (row, start, end) for each predicted span, with offsets in code points.

    Features use about thirty times as much memory as the text, so text over ``SLICE_BYTES`` is
    tagged in line-aligned chunks. Every chunk uses the file-level features of the full text.
    """
    data, offsets = arrays.flat_bytes(texts)
    line_offsets = arrays.sorted_distinct(
        np.append(offsets, np.flatnonzero(data == ord("\n")) + 1)
    )
    continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
    chunks = {}
    for line_slice in arrays.chunk_by_size(np.diff(line_offsets), SLICE_BYTES):
        chunk_start = line_offsets[line_slice.start]
        chunk_end = line_offsets[line_slice.stop]
        chunk = arrays.to_binary_array(
            data[chunk_start:chunk_end],
            offsets.clip(chunk_start, chunk_end) - chunk_start,
        )
        chunks[chunk_start] = chunk.cast(pa.large_string())
    layout = sum(map(count_layout, chunks.values())) if len(chunks) > 1 else None
    for chunk_start, chunk in chunks.items():
        byte_spans = chunk_start + _predict_byte_spans(chunk, tagger, layout)
        rows = np.searchsorted(offsets, byte_spans[0], "right") - 1
        byte_positions = np.array([offsets[rows], *byte_spans])
        text_starts, starts, ends = byte_positions - np.searchsorted(
            continuation_positions, byte_positions
        )
        yield from zip(
            rows.tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
        )


def _predict_byte_spans(
    texts: pa.Array, tagger: Crf, layout: np.ndarray | None
) -> np.ndarray:
    """Return predicted span starts and ends as byte offsets into the concatenated ``texts``."""
    tokens = extract_token_features(texts, layout)
    tags = tagger.decode(tokens.features, tokens.lines)
    boundaries = np.append(tokens.lines, np.flatnonzero(tags == BEGIN))
    start_tokens, end_tokens = arrays.runs(tags != OUTSIDE, boundaries)
    return np.array([tokens.starts[start_tokens], tokens.ends[end_tokens - 1]])


def _redacted(text: str, spans: list[tuple[str, int, int, int]]) -> str:
    parts, max_end = [], -1
    for start, end in sorted((value_start, end) for _, _, end, value_start in spans):
        if start > max_end:
            parts += [text[max(max_end, 0) : start], PLACEHOLDER]
        max_end = max(max_end, end)
    return "".join(parts) + text[max(max_end, 0) :]
