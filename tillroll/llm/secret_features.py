"""Tokenization and feature extraction for the secret tagger.

A token is a run of letters and digits, or a single punctuation mark. A *word* is a
whitespace-delimited group of tokens, and each line is one sequence. Apart from the listed keywords,
no feature contains token text, so a model cannot memorise secrets from its training data.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm import arrays

# In order: credential keywords; prefixes of well-known key formats; filler words between a name and
# its value; and keywords that precede harmless values which may look random.
_KEYWORD_GROUPS = (
    "apikey auth authorization bearer credential credentials key pass passphrase passwd password"
    " pwd secret token",
    "gho ghp ghs glpat hf npm sk xoxb xoxp",
    "is to was",
    "build com example file http https id order org path ref uuid version www",
)
_KEYWORDS = pa.array(" ".join(_KEYWORD_GROUPS).split(), pa.large_binary())
_KEYWORD_GROUP_IDS = np.repeat(
    np.arange(1, len(_KEYWORD_GROUPS) + 1),
    [len(group.split()) for group in _KEYWORD_GROUPS],
)

_LOWER, _UPPER, _DIGIT, _WIDE, _PAST_F, _MARK = (1 << bit for bit in range(6))
_BYTE_CLASS = np.zeros(256, np.uint8)
_BYTE_CLASS[list(string.ascii_lowercase.encode())] = _LOWER
_BYTE_CLASS[list(string.ascii_uppercase.encode())] = _UPPER
_BYTE_CLASS[list(string.digits.encode())] = _DIGIT
_BYTE_CLASS[
    list((string.ascii_lowercase[6:] + string.ascii_uppercase[6:]).encode())
] |= _PAST_F
_BYTE_CLASS[list(string.punctuation.encode())] = _MARK
_BYTE_CLASS[0x80:] = _WIDE

# A token's shape encodes its character classes, its punctuation mark, or its keyword group.
_PUNCTUATION_SHAPE = np.zeros(256, np.int16)
_PUNCTUATION_SHAPE[list(string.punctuation.encode())] = np.arange(
    len(string.punctuation)
)
_FIRST_KEYWORD_SHAPE = _MARK + len(string.punctuation)
_N_SHAPES = _FIRST_KEYWORD_SHAPE + len(_KEYWORD_GROUPS)

_LENGTH_CLASS = np.digitize(np.arange(49), [3, 6, 8, 12, 16, 20, 28, 36, 48]).astype(
    np.int16
)
_LENGTHS, _CHURNS, _FILE_KINDS = 10, 4, 6
_TEMPLATE_SIZES = (
    _N_SHAPES * _LENGTHS * _CHURNS,
    _N_SHAPES * 4,
    _LENGTHS * _CHURNS * 8,
    _N_SHAPES * _N_SHAPES,
    _N_SHAPES * 2 * 2,
    _N_SHAPES * 2,
    _N_SHAPES * 2,
    (len(_KEYWORD_GROUPS) + 1) * _LENGTHS * 4,
    _FILE_KINDS * _CHURNS,
)
N_FEATURES = sum(_TEMPLATE_SIZES)


class Tokens(NamedTuple):
    """The tokens of a batch: byte offsets within the batch, features, and line boundaries."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    lines: np.ndarray


def count_layout(texts: pa.Array) -> np.ndarray:
    """Count the tokens, punctuation marks and non-blank lines in each text.

    The counts are additive across chunks split at line boundaries.
    """
    data, offsets = arrays.flat_bytes(texts)
    byte_classes, starts, _, line_offsets = _split(data, offsets)
    return _compute_layout_counts(byte_classes, starts, line_offsets, offsets)


def extract_token_features(texts: pa.Array, layout: np.ndarray | None = None) -> Tokens:
    """Extract features from each token's shape, enclosing word, neighbours and file type.

    If the texts are chunks of files, pass the :func:`count_layout` of the full files as ``layout``.
    """
    data, offsets = arrays.flat_bytes(texts)
    byte_classes, starts, ends, line_offsets = _split(data, offsets)
    if not len(starts):
        return Tokens(
            starts, ends, np.zeros((len(_TEMPLATE_SIZES), 0), np.int16), offsets[:1]
        )
    if layout is None:
        layout = _compute_layout_counts(byte_classes, starts, line_offsets, offsets)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[line_offsets[:-1]] = 0
        return shifted

    def lead(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[line_offsets[1:] - 1] = 0
        return shifted

    class_bits = np.bitwise_or.reduceat(byte_classes, starts)
    lengths = ends - starts
    keyword_group = _match_keyword_groups(texts, starts, ends)
    shape = np.where(
        keyword_group > 0,
        _FIRST_KEYWORD_SHAPE - 1 + keyword_group,
        class_bits + _PUNCTUATION_SHAPE[data[starts]],
    )
    transitions = _count_char_transitions(byte_classes, starts)
    length_bucket = _LENGTH_CLASS.take(lengths, mode="clip")
    randomness = _score_randomness(transitions, lengths)
    continues_word = lag(ends + 1) == starts + 1

    word_starts = np.flatnonzero(~continues_word)
    word_index = np.cumsum(~continues_word) - 1
    word_lengths = np.add.reduceat(lengths, word_starts)
    word_length_bucket = _LENGTH_CLASS.take(word_lengths, mode="clip")[word_index]
    word_randomness = _score_randomness(
        np.add.reduceat(transitions, word_starts), word_lengths
    )[word_index]
    flags = (
        ((class_bits & _DIGIT) > 0)
        + 2 * (keyword_group == 2)
        + 4 * ((keyword_group == 4) | (data[starts] == ord("@")))
    )
    word_flags = np.bitwise_or.reduceat(flags.astype(np.int16), word_starts)[word_index]
    is_suspicious = ((word_flags & 1) > 0) | (word_randomness > 0)

    # Find the keyword before a value, skipping up to four punctuation or filler tokens (`"key": "`).
    is_filler = (class_bits == _MARK) | (keyword_group == 3)
    preceding_group = np.zeros_like(keyword_group)
    for _ in range(5):
        preceding_group = lag(np.where(is_filler, preceding_group, keyword_group))

    templates = (
        (shape * _LENGTHS + length_bucket) * _CHURNS + randomness,
        (shape * 2 + continues_word) * 2 + lead(continues_word),
        (word_length_bucket * _CHURNS + word_randomness) * 8 + word_flags,
        lag(shape) * _N_SHAPES + shape,
        (lag(shape) * 2 + continues_word) * 2 + is_suspicious,
        lag(lag(shape)) * 2 + is_suspicious,
        lead(shape) * 2 + lead(continues_word),
        ((preceding_group * _LENGTHS + word_length_bucket) * 2 + is_suspicious) * 2
        + is_filler,
        _classify_files(layout, np.searchsorted(starts, offsets)) * _CHURNS
        + word_randomness,
    )
    template_offsets = arrays.lengths_to_offsets(_TEMPLATE_SIZES)[:-1, None].astype(
        np.int16
    )
    return Tokens(
        starts, ends, np.array(templates, np.int16) + template_offsets, line_offsets
    )


def _split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the byte classes, token starts and ends, and line boundaries as token indices."""
    byte_classes = arrays.translate(data, _BYTE_CLASS)
    punct_positions = np.flatnonzero(byte_classes == _MARK)
    starts, ends = arrays.runs(
        byte_classes > 0,
        np.concatenate([offsets, punct_positions, punct_positions + 1]),
    )
    line_breaks = np.concatenate([offsets, np.flatnonzero(data == ord("\n"))])
    return (
        byte_classes,
        starts,
        ends,
        arrays.sorted_distinct(np.searchsorted(starts, line_breaks)),
    )


def _compute_layout_counts(
    byte_classes: np.ndarray,
    starts: np.ndarray,
    line_offsets: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    file_offsets = np.searchsorted(starts, offsets)
    n_punct = arrays.count_per_row(byte_classes[starts] == _MARK, file_offsets)
    return np.array(
        [
            np.diff(file_offsets),
            n_punct,
            np.diff(np.searchsorted(line_offsets, file_offsets)),
        ]
    )


def _match_keyword_groups(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each token's 1-based group in ``_KEYWORD_GROUPS``, or 0 if it is not a keyword."""
    tokens = arrays.extract_spans(
        arrays.flat_bytes(pc.ascii_lower(texts))[0], starts, ends
    )
    keyword_indices = pc.index_in(tokens, _KEYWORDS).fill_null(-1).to_numpy()
    return np.append(_KEYWORD_GROUP_IDS, 0).astype(np.int16)[keyword_indices]


def _count_char_transitions(byte_classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count each token's transitions between letters and digits, or from lower to upper case."""
    previous = byte_classes[:-1]
    current = byte_classes[1:]
    is_transition = np.append(
        False, ((previous ^ current) & _DIGIT | (previous << 1) & current & _UPPER) > 0
    )
    is_transition[starts] = False
    positions = np.flatnonzero(is_transition & (byte_classes > 0))
    return np.bincount(np.searchsorted(starts, positions) - 1, minlength=len(starts))


def _score_randomness(transitions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a score from 0 (an ordinary word) to 3 (a random-looking string)."""
    return (
        (transitions > 0).astype(np.int16)
        + (transitions > 2)
        + ((transitions > 2) & (4 * transitions > lengths))
    )


def _classify_files(layout: np.ndarray, file_offsets: np.ndarray) -> np.ndarray:
    """Return each token's file type: prose, mixed or code, with either short or long lines."""
    n_tokens, n_punct, n_lines = layout
    style = (4 * n_punct > n_tokens).astype(np.int16) + (5 * n_punct > 2 * n_tokens)
    return np.repeat(style * 2 + (n_tokens < 16 * n_lines), np.diff(file_offsets))
