"""Byte-level BPE from a ranks file, without a tokenizer library.

Text is split into pre-tokens by a regex, and each takes one of two paths. A minimal perfect hash
looks up pre-tokens that are already in the vocabulary. The rest start as a linked list of bytes,
and adjacent pairs are merged using a heap, lowest rank first with ties going to the leftmost. This
takes O(n log n) for n bytes. No shuffle is required.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.perfect_hash import PerfectHash
from tillroll.llm.tasks import Batches, Columns, map_batches, map_texts, slices
from tillroll.llm.tokenizing import ID_TYPE, CachedWordEncoder, count_ids, pack_ids

# The pre-tokenization pattern that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0, as hexadecimal code points. The regex module
# recognizes them, but tiktoken splits using Unicode 16.0, where they are unassigned.
_NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_RANGES = re.sub(
    r"\w+", lambda match: chr(int(match[0], 16)), _NEWER_UNICODE_CODE_POINTS
).split()
_LATER_CHARACTER = re.compile(f"[{''.join(_NEWER_UNICODE_RANGES)}]")
_UNASSIGNED = "\uffff"


@dataclass(frozen=True)
class Ranks:
    """A BPE vocabulary with one base64 token and its rank per line. The rank is also the token id."""

    content: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Ranks":
        """Load a ``.tiktoken`` file. It must have a token for each of the 256 bytes."""
        return cls(Path(path).read_bytes(), pattern)

    def by_token(self) -> dict[bytes, int]:
        """Return a mapping from token to rank."""
        entries = (line.split() for line in self.content.splitlines() if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_texts(
    docs_df: DataFrame,
    ranks: Ranks,
    *,
    decode: bool = False,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize every row, returning ``passthrough_cols``, ``n_tokens`` and the packed ``ids``.

    With ``decode``, the ids are also decoded back to bytes in ``decoded``. Null or empty text has no
    ids, long text is not truncated, and special tokens are treated as ordinary text. Duplicate rows
    and rows with a null id are encoded like any other. Other columns are ignored, and empty input
    returns no rows.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        codec = _get_cached_codec(ranks)
        ids = codec.encode(texts)
        decoded = codec.decode(ids) if decode else None
        return {"n_tokens": count_ids(ids), "ids": ids, "decoded": decoded}

    schema = "n_tokens bigint, ids binary" + (", decoded binary" if decode else "")
    return map_texts(docs_df, encode_batch, schema, passthrough_cols)


def decode_ids(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode packed ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    Null is treated as empty, and unknown ids raise an error.
    """

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches, "ids"):
            yield {
                "doc_id": batch["doc_id"],
                "decoded": _get_cached_codec(ranks).decode(batch["ids"]),
            }

    ids_df = encoded_df.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_batches(ids_df, decode_batches, "doc_id bigint, decoded binary")


class Codec:
    """A BPE encoder and decoder that holds the lookup tables for one vocabulary."""

    def __init__(self, ranks: Ranks):
        token_to_id = ranks.by_token()
        if any(bytes([byte]) not in token_to_id for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        id_to_token = {rank: token for token, rank in token_to_id.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._hash = PerfectHash(list(token_to_id))
        self._id_in_slot = np.array(list(token_to_id.values()))[
            np.argsort(self._hash(list(token_to_id)))
        ]
        self._byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]
        self._merges = {
            (token_to_id[token[:split_pos]], token_to_id[token[split_pos:]]): rank
            for token, rank in token_to_id.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in token_to_id and token[split_pos:] in token_to_id
        }
        self._pattern = regex.compile(ranks.pattern)
        # A custom pattern may match across whitespace, so words cannot be encoded independently.
        self._memo = (
            CachedWordEncoder(self._encode_all)
            if ranks.pattern == SPLIT_PATTERN
            else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        if self._memo:
            return self._memo(texts)
        return pa.array(self._encode_all(arrays.to_pylist(texts)), pa.large_binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        data, offsets = arrays.flat_bytes(packed_ids)
        tokens = self._tokens.take(data.view(ID_TYPE))
        if tokens.null_count or (offsets % ID_TYPE.itemsize).any():
            raise ValueError("these are not packed ids of this vocabulary")
        decoded, token_offsets = arrays.flat_bytes(tokens)
        return arrays.to_binary_array(
            decoded, token_offsets[offsets // ID_TYPE.itemsize]
        )

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        pre_tokenized = list(map(self._split, texts))
        distinct = list(set(chain.from_iterable(pre_tokenized)))
        packed_ids = dict(
            zip(distinct, self._resolve([pre_token.encode() for pre_token in distinct]))
        )
        return [
            b"".join(map(packed_ids.get, pre_tokens)) for pre_tokens in pre_tokenized
        ]

    def _split(self, text: str) -> list[str]:
        """Split text into pre-tokens using Unicode 16.0 character classes."""
        if text.isascii() or not _LATER_CHARACTER.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(_LATER_CHARACTER.sub(_UNASSIGNED, text))
        return [text[match.start() : match.end()] for match in matches]

    def _resolve(self, pre_tokens: list[bytes]) -> Iterator[bytes]:
        candidate_ids = self._id_in_slot[self._hash(pre_tokens)]
        candidate_tokens = arrays.to_pylist(self._tokens.take(candidate_ids))
        for pre_token, token, rank in zip(
            pre_tokens, candidate_tokens, candidate_ids.tolist()
        ):
            yield pack_ids([rank] if pre_token == token else self._merge(pre_token))

    def _merge(self, pre_token: bytes) -> list[int]:
        """Apply BPE merges to a pre-token and return its token ids.

        Nodes removed by a merge hold None, as does the trailing sentinel, which is also node -1.
        """
        get_rank = self._merges.get
        ids = [*map(self._byte_ids.__getitem__, pre_token), None]
        prev_links = list(range(-1, len(ids)))
        next_links = list(range(1, len(ids) + 1))
        ranks = map(get_rank, pairwise(ids))
        heap = [(rank, left) for left, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if get_rank((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = rank, None
            prev_node = prev_links[left]
            next_node = next_links[right]
            next_links[left], prev_links[next_node] = next_node, left
            if (pair_rank := get_rank((ids[prev_node], rank))) is not None:
                heappush(heap, (pair_rank, prev_node))
            if (pair_rank := get_rank((rank, ids[next_node]))) is not None:
                heappush(heap, (pair_rank, left))
        return [rank for rank in ids if rank is not None]


@lru_cache(maxsize=1)
def _get_cached_codec(ranks: Ranks) -> Codec:
    """Return the codec, cached per worker and reused across tasks."""
    return Codec(ranks)
