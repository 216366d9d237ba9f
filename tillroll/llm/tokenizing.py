"""Encode texts as token ids with the ``tokenizers`` or ``sentencepiece`` library.

Ids are *packed* into one binary value per text, as little-endian unsigned 32-bit integers. Read
them with ``numpy.frombuffer(ids, "<u4")``.
"""

import hashlib
import json
import os
import re
import string
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import arrays

ID_TYPE = np.dtype("<u4")

# Each worker's cache has 2 ** 21 slots of 24 bytes and holds 2 ** 23 ids: about 80 MB when full.
MEMO_SLOT_BITS, MEMO_IDS = 21, 1 << 23

# The split pattern of word-level vocabularies. Like the byte-level pattern, a match never extends
# from a word into the following whitespace or punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PUNCTUATION = ".,;:!?#$%&*"
_MAY_BEGIN_WORD = arrays.build_byte_mask(arrays.WHITE_SPACE + _PUNCTUATION.encode())
_ASCII_LETTER = arrays.build_byte_mask(string.ascii_letters.encode())
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_KEY_BYTES = 15

Encode = Callable[[list[str]], list[bytes]]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to the file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def count_ids(packed: pa.Array) -> np.ndarray:
    """Return the number of token ids in each packed value."""
    return np.diff(arrays.flat_bytes(packed)[1]) // ID_TYPE.itemsize


class CachedWordEncoder:
    """Encodes texts word by word, caching the ids of recent words in a fixed-size hash table.

    Texts are split where whitespace begins and where punctuation follows a letter, so a word
    includes its leading space. The ids match those of the full text for any tokenizer that uses no
    context across these boundaries. Slots store a short word's exact bytes as the key, so hash
    collisions cannot cause false hits.
    """

    def __init__(
        self, encode: Encode, slot_bits: int = MEMO_SLOT_BITS, room: int = MEMO_IDS
    ):
        self._encode = encode
        self._slot_bits = slot_bits
        self._room = room
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._used > self._room:
            self._forget()
        data, offsets = arrays.flat_bytes(texts)
        word_offsets = _find_word_boundaries(data, offsets)
        starts, counts = (
            self._places(data, word_offsets).view(np.int32).reshape(-1, 2).T
        )
        ids = self._ids.take(arrays.concat_ranges(starts, counts))
        id_offsets = arrays.lengths_to_offsets(counts)[
            np.searchsorted(word_offsets, offsets)
        ]
        return arrays.to_binary_array(ids.view(np.uint8), id_offsets * ID_TYPE.itemsize)

    def _forget(self) -> None:
        self._slots = np.zeros((1 << self._slot_bits, 3), np.uint64)
        self._ids, self._used = np.empty(self._room, ID_TYPE), 0

    def _places(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return each word's location in the id buffer: a 32-bit start and count in one uint64."""
        byte_windows = arrays.sliding_uint64(data)
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        key_head = byte_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        key_tail = np.minimum(lengths, _KEY_BYTES + 1).view(np.uint64) << 56
        long_indices = np.flatnonzero(lengths > 8)
        tail_masks = _LOW_BYTE_MASKS[:8].take(lengths[long_indices] - 8, mode="clip")
        key_tail[long_indices] |= byte_windows[starts[long_indices] + 8] & tail_masks
        hashes = (
            key_head ^ (key_tail * arrays.GOLDEN_RATIO_64) ^ (key_head >> 29)
        ) * arrays.GOLDEN_RATIO_64
        slots = (hashes >> (64 - self._slot_bits)).view(np.int64)

        cached_head, cached_tail, locations = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero((cached_head != key_head) | (cached_tail != key_tail))
        words = (
            arrays.to_binary_array(data, word_offsets).take(misses).dictionary_encode()
        )
        locations[misses] = self._store(words.dictionary)[words.indices.to_numpy()]
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        cacheable = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._slots[slots[cacheable]] = np.column_stack(
            [key_head[cacheable], key_tail[cacheable], locations[cacheable]]
        )
        return locations.copy()

    def _store(self, words: pa.Array) -> np.ndarray:
        packed = self._encode(arrays.to_pylist(words.cast(pa.large_string())))
        data, offsets = arrays.flat_bytes(pa.array(packed, pa.large_binary()))
        offsets = self._used + offsets // ID_TYPE.itemsize
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[offsets[0] : offsets[-1]], self._used = (
            data.view(ID_TYPE),
            offsets[-1],
        )
        locations = np.column_stack([offsets[:-1], np.diff(offsets)])
        return locations.astype(np.int32).ravel().view(np.uint64)


@dataclass(frozen=True)
class LibraryTokenizer:
    """A tokenizer that stores its file contents so it can be serialized to executors with the job.

    It adds no BOS, EOS or other special tokens, and neither truncates nor pads. Special token
    strings within a text get the library's default handling.
    """

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str) -> "LibraryTokenizer":
        """Load a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file."""
        if Path(path).suffix not in _LIBRARIES:
            raise ValueError(f"expected a .json or .model tokenizer: {path}")
        return cls(_LIBRARIES[Path(path).suffix], Path(path).read_bytes())

    @property
    def digest(self) -> str:
        """Hash of the tokenizer file and library version, since either can affect the ids."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        return _get_cached_encoder(self)(texts)


@lru_cache(maxsize=1)
def _get_cached_encoder(tokenizer: LibraryTokenizer) -> Callable[[pa.Array], pa.Array]:
    """Return this worker's encoder, which is reused across tasks."""
    if tokenizer.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=tokenizer.content)
        return _make_full_text_encoder(
            lambda texts: [pack_ids(processor.encode(text)) for text in texts]
        )

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = Tokenizer.from_buffer(tokenizer.content)
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> list[bytes]:
        return [
            pack_ids(encoding.ids)
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if _supports_per_word_encoding(json.loads(tokenizer.content)):
        return CachedWordEncoder(_with_latin_fast_path(model, encode))
    return _make_full_text_encoder(encode)


def _with_latin_fast_path(model: Tokenizer, encode: Encode) -> Encode:
    """Wrap ``encode`` so that words of Latin letters go directly to the library's merge step.

    Normalization and pre-tokenization take twice as long as merging, and for these words they only
    map each character to a fixed string. That mapping is precomputed by running both steps here.
    """

    def preprocess(text: str) -> str:
        normalized = model.normalizer.normalize_str(text) if model.normalizer else text
        ((pre_token, _),) = model.pre_tokenizer.pre_tokenize_str(normalized)
        return pre_token

    char_map = {ord(letter): preprocess(letter) for letter in _LATIN_LETTERS}
    char_map[ord(" ")] = preprocess(" a").removesuffix("a")
    match_latin_word = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch
    tokenize = model.model.tokenize

    def encode_words(words: list[str]) -> list[bytes]:
        latin_mask = list(map(bool, map(match_latin_word, words)))
        fallback_ids = iter(
            encode([word for word, is_latin in zip(words, latin_mask) if not is_latin])
        )
        return [
            (
                pack_ids([token.id for token in tokenize(word.translate(char_map))])
                if is_latin
                else next(fallback_ids)
            )
            for word, is_latin in zip(words, latin_mask)
        ]

    return encode_words


def _make_full_text_encoder(encode: Encode) -> Callable[[pa.Array], pa.Array]:
    return lambda texts: pa.array(encode(arrays.to_pylist(texts)), pa.large_binary())


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether every tokenizer step is known to produce the same ids when run per word."""

    def get_steps(step: dict | None, sequence_key: str) -> list[dict]:
        return step.get(sequence_key, [step]) if step else []

    def is_safe_normalizer(step: dict) -> bool:
        collapses_whitespace = (step.get("pattern"), step.get("content")) == (
            {"Regex": r"\s+"},
            " ",
        )
        return collapses_whitespace or step["type"] in ("NFC", "Lowercase")

    def is_unprefixed_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def splits_on_words(step: dict) -> bool:
        if is_unprefixed_byte_level(step):
            return step.get("use_regex", True)
        split_config = (step.get("pattern"), step.get("behavior"), step.get("invert"))
        return split_config == ({"Regex": _WORD_PATTERN}, "Removed", True)

    def is_safe_added_token(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        has_delimiter = any(
            char.isspace() or char in _PUNCTUATION for char in token["content"]
        )
        return not (is_context_sensitive or has_delimiter or token["content"].isalpha())

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(map(is_safe_normalizer, get_steps(config["normalizer"], "normalizers")))
        and any(map(splits_on_words, pre_tokenizers[:1]))
        and all(map(is_unprefixed_byte_level, pre_tokenizers[1:]))
        and all(map(is_safe_added_token, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur at text boundaries, at ASCII whitespace after a character known not to be
    whitespace, and at punctuation after a letter. In UTF-8, non-ASCII whitespace is two bytes
    starting with 0xC2 or three bytes starting with 0xE1 to 0xE3. Two-byte sequences starting with
    0xC3 are letters, except for the multiplication and division signs.
    """
    candidates = np.flatnonzero(arrays.translate(data, _MAY_BEGIN_WORD))
    prev_byte = data[candidates - 1]
    is_space = data[candidates] <= 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (is_space & (prev_byte > 0x20)) | arrays.translate(
        prev_byte, _ASCII_LETTER
    )

    multibyte_indices = np.flatnonzero(prev_byte >= 0x80)
    prev_byte2, prev_byte3 = (
        data.take(candidates[multibyte_indices] - lag, mode="clip") for lag in (2, 3)
    )
    after_letter = (
        (prev_byte2 == 0xC3)
        & (prev_byte[multibyte_indices] != 0x97)
        & (prev_byte[multibyte_indices] != 0xB7)
    )
    after_non_space = (prev_byte2 != 0xC2) & ((prev_byte3 < 0xE1) | (prev_byte3 > 0xE3))
    is_boundary[candidates[multibyte_indices]] = after_letter | (
        is_space[multibyte_indices] & after_non_space
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
