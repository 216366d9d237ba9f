"""Test token counts, byte-level BPE and token files against reference tokenizer libraries."""

import hashlib
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tests.helpers import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    given,
    make_edge_case_rows,
    generate_text,
)
from tillroll.llm import byte_bpe, queries
from tillroll.llm.perfect_hash import PerfectHash
from tillroll.llm.range_coder import (
    LANE_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tillroll.llm.token_counts import count_tokens, read_cache
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.tokenizing import (
    LibraryTokenizer,
    CachedWordEncoder,
    pack_ids,
    vocabulary_path,
)

CHARACTERS = "aZé×1'.,!#<| \n\t\x1c\u00a0\u0301\u2003\u3000の😀"
PIECES = st.sampled_from([*CHARACTERS, "'s", "'ll", "<|endoftext|>", "wordy" * 3])
TEXTS = st.lists(st.lists(PIECES, max_size=20).map("".join), min_size=1, max_size=5)


@cache
def ours(name):
    return LibraryTokenizer.from_file(vocabulary_path(name))


@cache
def theirs(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=vocabulary_path(name)).encode
    if name.endswith(".tiktoken"):
        vocab = {"mergeable_ranks": ranks().by_token(), "special_tokens": {}}
        return tiktoken.Encoding(
            name, pat_str=byte_bpe.SPLIT_PATTERN, **vocab
        ).encode_ordinary
    model = Tokenizer.from_file(vocabulary_path(name))
    return lambda text: model.encode(text, add_special_tokens=False).ids


@cache
def ranks():
    return byte_bpe.Ranks.from_file(vocabulary_path(queries.TRAINING_RANKS))


@cache
def codec():
    return byte_bpe.Codec(ranks())


class TestWordByWord:
    @pytest.mark.parametrize(
        "name",
        [queries.COUNTING_TOKENIZER, queries.EXPORT_TOKENIZER, "piece_bpe_32k.model"],
    )
    @settings(max_examples=300, deadline=None)
    @for_all(texts=TEXTS)
    def test_ids_match_full_text_encoding(self, name, texts):
        expected = [pack_ids(theirs(name)(text)) for text in texts]
        assert ours(name).encode(pa.array(texts)).to_pylist() == expected

    def test_context_dependent_tokenizer_falls_back_to_full_text(self):
        model = Tokenizer.from_file(vocabulary_path(queries.COUNTING_TOKENIZER))
        model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
        expected = [pack_ids(model.encode(text).ids) for text in EDGE_CASE_TEXTS[1:]]
        model.enable_truncation(2)
        tokenizer = LibraryTokenizer("tokenizers", model.to_str().encode())
        assert tokenizer.encode(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist() == expected

    def test_word_cache_handles_collisions(self):
        encoder = CachedWordEncoder(
            lambda words: [pack_ids(word.encode()) for word in words],
            slot_bits=2,
            room=50,
        )
        texts = [
            generate_text(1, 30),
            "abcdefghijklmnopX abcdefghijklmnopY a\0 a",
            generate_text(1, 31),
            "a a a",
        ]
        for text in texts * 2:
            assert encoder(pa.array([text])).to_pylist() == [pack_ids(text.encode())]


class TestCounts:
    def test_query_counts_match_reference(self, spark, typical_dir):
        encode = theirs(queries.COUNTING_TOKENIZER)
        rows = given("documents", "doc_id", "text")
        counts = [
            (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in rows
        ]
        expected = sorted((*row, row[2] > 512) for row in counts)
        assert collect_sorted_rows(queries.token_counts(spark, typical_dir)) == expected

    def test_counts_tokens_in_edge_case_rows(self, spark, tmp_path):
        name = queries.COUNTING_TOKENIZER
        rows = make_edge_case_rows()
        counts_df = count_tokens(
            documents(spark, rows), ours(name), str(tmp_path / "cache")
        )
        expected = [
            (i, len((t or "").encode()), len(theirs(name)(t or ""))) for i, t in rows
        ]
        assert Counter(collect_sorted_rows(counts_df)) == Counter(expected)

    def test_only_distinct_cache_misses_are_encoded_and_appended(self, spark, tmp_path):
        cache_dir = str(tmp_path / "cache")
        counting_tokenizer = ours(queries.COUNTING_TOKENIZER)

        def get_counts_and_cache_size(texts, tokenizer):
            counts_df = count_tokens(
                documents(spark, list(enumerate(texts))), tokenizer, cache_dir
            )
            return [row[2] for row in collect_sorted_rows(counts_df)], read_cache(
                spark, cache_dir, tokenizer
            ).count()

        assert get_counts_and_cache_size(
            ["a  b", "a  b", None, ""], counting_tokenizer
        ) == ([3, 3, 0, 0], 2)
        assert get_counts_and_cache_size(["a  b", "c"], counting_tokenizer) == (
            [3, 1],
            3,
        )
        assert get_counts_and_cache_size(["c"], counting_tokenizer) == ([1], 3)
        assert get_counts_and_cache_size(["a  b"], ours(queries.EXPORT_TOKENIZER)) == (
            [2],
            1,
        )


class TestByteBpe:
    @pytest.mark.parametrize("n_keys", [1, 2, 3, 7, 50_000])
    def test_hash_is_perfect_and_minimal(self, n_keys):
        keys = [b"%d" % i for i in range(n_keys)]
        assert sorted(PerfectHash(keys)(keys)) == list(range(n_keys))

    @settings(max_examples=300, deadline=None)
    @for_all(texts=TEXTS | st.lists(st.text("ab =", max_size=80), min_size=1))
    def test_ids_match_reference_and_round_trip(self, texts):
        packed = codec().encode(pa.array(texts))
        assert packed.to_pylist() == [
            pack_ids(theirs(queries.TRAINING_RANKS)(text)) for text in texts
        ]
        assert codec().decode(packed).to_pylist() == [text.encode() for text in texts]

    def test_long_pre_token_avoids_quadratic_runtime(self):
        text = "ab" * 200_000
        assert (
            codec().decode(codec().encode(pa.array([text])))[0].as_py() == text.encode()
        )

    def test_rejects_unknown_ids(self):
        with pytest.raises(IndexError):
            codec().decode(pa.array([pack_ids([60_000])]))

    def test_query_digests_match_reference(self, spark, typical_dir):
        expected = []
        for doc_id, text in sorted(given("documents", "doc_id", "text")):
            ids = theirs(queries.TRAINING_RANKS)(text)
            digests = [
                hashlib.sha256(data).hexdigest()
                for data in (pack_ids(ids), text.encode())
            ]
            expected.append((doc_id, len(ids), *digests))
        assert (
            collect_sorted_rows(queries.byte_bpe_round_trip(spark, typical_dir))
            == expected
        )

    def test_edge_case_rows_round_trip(self, spark):
        rows = make_edge_case_rows()
        encoded_df = byte_bpe.encode_texts(documents(spark, rows), ranks())
        decoded_df = byte_bpe.decode_ids(encoded_df, ranks())
        assert Counter(collect_sorted_rows(decoded_df)) == Counter(
            (i, (text or "").encode()) for i, text in rows
        )

    def test_invalid_utf8_bytes_become_replacement_characters(self, spark):
        # The text deliberately contains invalid UTF-8.
        docs_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
        encoded_df = byte_bpe.encode_texts(docs_df, ranks(), decode=True)
        assert encoded_df.first().decoded == "a\ufffdb".encode()


class TestRangeCoder:
    @pytest.mark.parametrize("n_ids", [0, 1, 2, LANE_IDS, LANE_IDS + 1, 300_001])
    @pytest.mark.parametrize("n_symbols", [1, 3, 2**19])
    def test_random_ids_round_trip(self, n_ids, n_symbols):
        ids = np.random.default_rng(n_ids).integers(
            2**19 - n_symbols, 2**19, n_ids, np.uint32
        )
        assert decode_block(encode_block(ids)).tolist() == ids.tolist()

    def test_highly_skewed_ids_round_trip(self):
        ids = (np.random.default_rng(0).random(500_000) < 0.001) * np.uint32(40_000)
        assert np.array_equal(decode_block(encode_block(ids)), ids)

    @pytest.mark.parametrize("order", [1, 2])
    def test_model_learns_from_context(self, order):
        # Each ID is determined by the previous one or two. All 31 are about equally frequent,
        # so a model without context would need about 5 bits per ID.
        ids = [0, 1]
        while len(ids) < 100_000:
            ids.append(
                (ids[-1] + 1) % 31 if order == 1 else (2 * ids[-1] + 28 * ids[-2]) % 31
            )
        assert 8 * len(encode_block(np.array(ids))) / len(ids) < 1.5

    @pytest.mark.parametrize("first", [64, 256])
    def test_model_learns_pattern_starting_late_in_lane(self, first):
        # From step ``first`` on, each ID is determined by the previous one. A model that
        # misses this pattern needs 8 bits per ID.
        tail_ids = 1 + (np.arange(LANE_IDS - first) + np.arange(200)[:, None]) % 255
        ids = np.pad(tail_ids, [(0, 0), (first, 0)]).ravel()
        assert 8 * len(encode_block(ids)) / tail_ids.size < 3

    def test_decodes_legacy_v1_block(self):
        block = bytes.fromhex(
            "544b4231e5e491a2339ee0262c010000030000000100000000000000010000000200000004000000"
            "35758e3c499482ff9d3851eab8aec841"
        )
        assert (
            block.startswith(b"TKB1")
            and decode_block(block).tolist() == [0, 1, 2] * 100
        )

    def test_detects_corruption_in_any_byte(self):
        block = encode_block(np.arange(40) % 7)
        for offset in range(len(block)):
            with pytest.raises(CorruptBlockError):
                decode_block(
                    block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
                )

    def test_rejects_out_of_range_ids(self):
        with pytest.raises(ValueError, match="below"):
            encode_block(np.array([2**19]))


class TestTokenFiles:
    @staticmethod
    def expected(rows):
        sorted_rows = sorted(
            rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
        )
        encoded = [
            theirs(queries.EXPORT_TOKENIZER)(text or "") + [2]
            for _, text in sorted_rows
        ]
        offsets = accumulate(map(len, encoded), initial=0)
        return [
            (row[0], offset, len(ids), pack_ids(ids))
            for row, offset, ids in zip(sorted_rows, offsets, encoded)
        ]

    def test_exported_ids_match_reference(self, spark, typical_dir):
        expected = self.expected(given("documents", "doc_id", "text"))
        actual = collect_sorted_rows(queries.token_export(spark, typical_dir))
        assert actual == [(*row[:3], zlib.crc32(row[3])) for row in expected]

    def test_full_and_range_reads_of_edge_case_rows_across_blocks(
        self, spark, tmp_path
    ):
        rows = make_edge_case_rows() + [
            (doc_id, generate_text(doc_id, 60)) for doc_id in range(100, 130)
        ]
        output_dir = str(tmp_path / "tokens")
        tokenizer = ours(queries.EXPORT_TOKENIZER)
        write_token_files(
            documents(spark, rows), output_dir, tokenizer, end_id=2, block_ids=500
        )
        expected = self.expected(rows)
        assert Counter(
            collect_sorted_rows(read_token_files(spark, output_dir))
        ) == Counter(expected)
        expected_in_range = [row for row in expected if row[0] in (110, 111, 112)]
        assert (
            collect_sorted_rows(read_token_files(spark, output_dir, (110, 112)))
            == expected_in_range
        )
        assert spark.read.parquet(f"{output_dir}/blocks").count() > 10
        with pytest.raises(Exception, match="already exists"):
            write_token_files(documents(spark, []), output_dir, tokenizer)


def test_unicode_pre_tokenization_matches_tiktoken():
    # After a letter or digit the contraction stays intact; other symbols group with the apostrophe.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(f"{chr(code)}'s " for code in code_points[start::64])
        for start in range(64)
    ]
    actual = codec().encode(pa.array(texts)).to_pylist()
    encode = theirs(queries.TRAINING_RANKS)
    assert [
        n for n, text in enumerate(texts) if actual[n] != pack_ids(encode(text))
    ] == []
