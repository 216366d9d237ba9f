"""An adaptive context-mixing range coder for one block of token ids.

Each block starts from a fresh model, so it can be decoded independently. Its ids are split into
lanes of consecutive ids. Each lane has its own range coder. The lanes advance in lockstep, one
vectorized operation per step, and share and update a single model.

A block is a sequence of little-endian 32-bit values: the magic bytes ``TKB2``; the CRC-32 of the
rest of the block; the CRC-32 of the packed ids; the counts of ids, distinct ids and lanes; the
distinct ids; the number of code words in each lane; and the lanes' code words.
"""

import zlib
from collections import deque
from itertools import pairwise

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets, changes
from tillroll.llm.tokenizing import ID_TYPE

MAGIC_BYTES = b"TKB2"
ID_BITS = 19
LANE_IDS = 512

# Renormalization shifts out one word at a time to keep a lane's range between 2 ** 30 and 2 ** 62.
_WORD_BITS = np.uint64(32)
_WORD_MASK = np.uint64(2**32 - 1)
_LOW_BITS = np.uint64(30)
_LOW_MASK = np.uint64(2**30 - 1)
_FULL_MASK = np.uint64(2**62 - 1)
_WEIGHT_BITS, _PAIR_BITS = 8, 16

# Maps magic bytes to {step after which the model is updated: number of recent steps to train on}.
# New blocks train on all steps since the last update. ``TKB1`` is kept so old blocks stay readable.
_MODEL_UPDATE_SCHEDULES = {
    MAGIC_BYTES: {
        step: step - prev_step
        for prev_step, step in pairwise([0, 1, 4, 16, *range(64, LANE_IDS, 64)])
    },
    b"TKB1": {1: 1, 4: 4, 16: 16, 64: 48, 256: 48},
}


class CorruptBlockError(ValueError):
    """Raised when a block has unknown magic bytes or fails checksum validation."""


class _ContextMixingModel:
    """Mixes three predictions of each lane's next symbol into one distribution.

    Order 0 uses symbol frequencies. Orders 1 and 2 each predict the symbol that has most often
    followed the last one or two symbols, weighted by how reliably it did so in that context.
    The model trains only on symbols that are already coded, so it is never serialized.
    It uses only integer arithmetic, so every machine computes the same intervals.
    """

    def __init__(self, n_symbols: int, n_lanes: int, magic: bytes = MAGIC_BYTES):
        self._order0_bits = max(16, n_symbols.bit_length() + 2)
        self.total_bits = np.uint64(self._order0_bits + _WEIGHT_BITS)
        self._counts = np.ones(n_symbols, np.int64)
        self._tables = np.zeros(n_symbols, np.int32), np.zeros(2**_PAIR_BITS, np.int32)
        self._contexts = np.zeros(n_lanes, np.int32), np.zeros(n_lanes, np.int32)
        self._lessons = _MODEL_UPDATE_SCHEDULES[magic]
        self._steps, self._history = 0, deque(maxlen=max(self._lessons.values()))
        self._share_out_order0()
        self._predict()

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``points``."""
        (order1_pred, order2_pred), (order1_mass, order2_mass) = (
            self._guesses,
            self._masses,
        )
        order1_start = self._scales * self._starts.take(order1_pred) + order2_mass * (
            order2_pred < order1_pred
        )
        order2_start = self._scales * self._starts.take(order2_pred) + order1_mass * (
            order1_pred <= order2_pred
        )
        predicted_mass = np.minimum(np.maximum(points - order1_start, 0), order1_mass)
        predicted_mass += np.minimum(np.maximum(points - order2_start, 0), order2_mass)
        return self._symbol_at.take(
            (points - predicted_mass) // self._scales, mode="clip"
        )

    def take(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval and advance the model one step."""
        starts = self._scales * self._starts.take(symbols)
        sizes = self._scales * self._sizes.take(symbols)
        for prediction, mass in zip(self._guesses, self._masses):
            starts += mass * (prediction < symbols)
            sizes += mass * (prediction == symbols)

        self._history.append((symbols, *self._contexts))
        self._steps += 1
        if self._steps in self._lessons:
            self._learn(self._lessons[self._steps])
        pair_hashes = (self._contexts[0] * 0x2545F491 + symbols) * 0x61C88647
        self._contexts = symbols, (pair_hashes >> (32 - _PAIR_BITS)) & (
            2**_PAIR_BITS - 1
        )
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _predict(self) -> None:
        """Compute the predictions and mixing weights for the current contexts.

        Order 2 gets its full weight, order 1 its share of the remainder, and order 0 the rest.
        """
        order1_entries, order2_entries = map(np.take, self._tables, self._contexts)
        self._guesses = order1_entries & (2**ID_BITS - 1), order2_entries & (
            2**ID_BITS - 1
        )
        order2_weight = order2_entries >> ID_BITS
        remaining_weight = 2**_WEIGHT_BITS - order2_weight
        order1_weight = (remaining_weight * (order1_entries >> ID_BITS)) >> _WEIGHT_BITS
        self._scales = remaining_weight - order1_weight
        self._masses = (
            order1_weight << self._order0_bits,
            order2_weight << self._order0_bits,
        )

    def _learn(self, n_steps: int) -> None:
        """Train on the last ``n_steps`` steps. Lower orders see only what higher orders miss."""
        symbols, *contexts = map(np.concatenate, zip(*list(self._history)[-n_steps:]))
        is_miss = ~_update_predictions(self._tables[1], contexts[1], symbols)
        symbols = symbols[is_miss]
        prev_symbols = contexts[0][is_miss]
        is_miss = ~_update_predictions(self._tables[0], prev_symbols, symbols)
        self._counts += np.bincount(symbols[is_miss], minlength=len(self._counts))
        self._share_out_order0()

    def _share_out_order0(self) -> None:
        remaining_mass = 2**self._order0_bits - len(self._counts)
        self._sizes = (1 + self._counts * remaining_mass // self._counts.sum()).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(self._sizes).astype(np.int32)
        self._symbol_at = np.repeat(
            np.arange(len(self._sizes), dtype=np.int32), self._sizes
        )


def _update_predictions(
    table: np.ndarray, contexts: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Store the weight and most frequent symbol of each observed context in ``table``.

    Return a mask of the symbols that the updated table predicts correctly.
    """
    pairs = np.sort((contexts.astype(np.int64) << ID_BITS) | symbols)
    pair_starts = np.flatnonzero(changes(pairs))
    pairs, counts = pairs[pair_starts], np.diff(pair_starts, append=len(pairs))
    context_starts = np.flatnonzero(changes(pairs >> ID_BITS))
    most_frequent = np.maximum.reduceat(
        (counts << ID_BITS) | (pairs & (2**ID_BITS - 1)), context_starts
    )
    context_counts = np.diff(pair_starts[context_starts], append=len(symbols))
    # Smooth so that a single observation gets zero weight and other symbols always remain possible.
    weights = (((most_frequent >> ID_BITS) - 1) << _WEIGHT_BITS) // (context_counts + 1)
    table[pairs[context_starts] >> ID_BITS] = (weights << ID_BITS) | (
        most_frequent & (2**ID_BITS - 1)
    )
    entries = table.take(contexts)
    return (entries >= 2**ID_BITS) & ((entries & (2**ID_BITS - 1)) == symbols)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids, which must be below ``2 ** ID_BITS``. The input may be empty."""
    if len(ids) and ids.max() >= 2**ID_BITS:
        raise ValueError(f"token ids must be below {2**ID_BITS}")
    is_used = np.bincount(ids, minlength=1) > 0
    alphabet = np.flatnonzero(is_used)
    n_lanes = -(-len(ids) // LANE_IDS)
    parts = [
        [zlib.crc32(ids.astype(ID_TYPE)), len(ids), len(alphabet), n_lanes],
        alphabet,
    ]
    if n_lanes:
        symbols = np.zeros((n_lanes, -(-len(ids) // n_lanes)), np.int32)
        symbols.ravel()[: len(ids)] = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]
        parts += _encode_lanes(symbols, _ContextMixingModel(len(alphabet), n_lanes))
    body = b"".join(np.asarray(part).astype(ID_TYPE).tobytes() for part in parts)
    return MAGIC_BYTES + zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block to token ids, verifying the checksums of both the stored bytes and the ids."""
    magic = bytes(block[:4])
    if magic not in _MODEL_UPDATE_SCHEDULES or block[4:8] != zlib.crc32(
        block[8:]
    ).to_bytes(4, "little"):
        raise CorruptBlockError("the block's bytes don't match their checksum")
    body = np.frombuffer(block, ID_TYPE, offset=8)
    checksum, n_ids, n_symbols, n_lanes = body[:4].tolist()
    alphabet, lengths, words = np.split(body[4:], [n_symbols, n_symbols + n_lanes])
    if not n_lanes:
        return alphabet
    symbols = _decode_lanes(
        words,
        lengths,
        -(-n_ids // n_lanes),
        _ContextMixingModel(n_symbols, n_lanes, magic),
    )
    ids = alphabet[symbols.ravel()[:n_ids]]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return ids


def _encode_lanes(symbols: np.ndarray, model: _ContextMixingModel) -> list[np.ndarray]:
    """Encode all lanes and return the code word count per lane and the code words.

    A lane's words represent the lower bound of its final interval. They are buffered as 64-bit
    values so that carry propagation can be deferred until all symbols are encoded.
    """
    n_lanes, n_steps = symbols.shape
    buffer = np.empty((n_steps + 2) * n_lanes, np.uint64)
    cursors = np.arange(n_lanes)
    lows = np.zeros(n_lanes, np.uint64)
    widths = np.full(n_lanes, _FULL_MASK)
    for step_symbols in np.ascontiguousarray(symbols.T):
        starts, sizes = model.take(step_symbols)
        units = widths >> model.total_bits
        lows = lows + units * starts
        widths = units * sizes
        renorm_lanes = np.flatnonzero(widths <= _LOW_MASK)
        renorm_lows = lows[renorm_lanes]
        positions = cursors[renorm_lanes]
        buffer[positions], cursors[renorm_lanes] = (
            renorm_lows >> _LOW_BITS,
            positions + n_lanes,
        )
        lows[renorm_lanes] = (renorm_lows & _LOW_MASK) << _WORD_BITS
        widths[renorm_lanes] <<= _WORD_BITS
    buffer[cursors], buffer[cursors + n_lanes] = (
        lows >> _LOW_BITS,
        (lows & _LOW_MASK) << 2,
    )
    lengths = cursors // n_lanes + 2
    lane_words = buffer.reshape(-1, n_lanes)[: lengths.max()].T
    words = lane_words[np.arange(lengths.max()) < lengths[:, None]]
    while (carries := words >> _WORD_BITS).any():
        words &= _WORD_MASK
        words[:-1] += carries[1:]
    return [lengths, words]


def _decode_lanes(
    words: np.ndarray, lengths: np.ndarray, n_steps: int, model: _ContextMixingModel
) -> np.ndarray:
    """Decode all lanes. Each reads 62 bits initially and 32 more on every renormalization."""
    words = words.astype(np.uint64)
    cursors = lengths_to_offsets(lengths)[:-1]
    bit_windows = (words[:-1] << _LOW_BITS) | (words[1:] >> 2)
    codes = bit_windows[cursors]
    widths = np.full(len(lengths), _FULL_MASK)
    symbols = np.empty((n_steps, len(lengths)), np.int32)
    for step in range(n_steps):
        units = widths >> model.total_bits
        symbols[step] = model.symbols_at((codes // units).astype(np.int32))
        starts, sizes = model.take(symbols[step])
        codes = codes - units * starts
        widths = units * sizes
        renorm_lanes = np.flatnonzero(widths <= _LOW_MASK)
        cursors[renorm_lanes] = positions = cursors[renorm_lanes] + 1
        codes[renorm_lanes] = (codes[renorm_lanes] << _WORD_BITS) | (
            bit_windows[positions] & _WORD_MASK
        )
        widths[renorm_lanes] <<= _WORD_BITS
    return symbols.T
