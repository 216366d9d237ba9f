"""Test repeated span removal against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.samples import (
    deduplicate_by_id,
    documents,
    given,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tillroll.llm.queries import repeated_span_report
from tillroll.llm.repeated_spans import find_repeated_passages, remove_repeated_spans


def brute_force_remove_repeats(texts, length):
    def hash_windows(data):
        return (hash(data[pos : pos + length]) for pos in range(len(data) - length + 1))

    encoded = {doc_id: text.encode() for doc_id, text in sorted(texts.items())}
    counts = Counter(
        window for data in encoded.values() for window in hash_windows(data)
    )
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        spans = []
        cleaned = b""
        start = 0
        for pos, window in enumerate(hash_windows(data)):
            if counts[window] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        for is_removed, run in groupby(removal_mask):
            end = start + len(list(run))
            if is_removed:
                spans.append((start, end))
            else:
                cleaned += data[start:end]
            start = end
        yield doc_id, len(data), spans, cleaned


def brute_force_repeated_passages(texts, length):
    def hash_windows(words):
        return (
            hash(tuple(words[pos : pos + length]))
            for pos in range(len(words) - length + 1)
        )

    words_by_doc = {
        doc_id: text.encode().split() for doc_id, text in sorted(texts.items())
    }
    counts = Counter(
        window for words in words_by_doc.values() for window in hash_windows(words)
    )
    for doc_id, words in words_by_doc.items():
        repeat_mask = bytearray(len(words))
        for pos, window in enumerate(hash_windows(words)):
            if counts[window] > 1:
                repeat_mask[pos : pos + length] = b"\1" * length
        yield from ((doc_id, *run.span()) for run in re.finditer(b"\1+", repeat_mask))


def test_report_matches_brute_force(spark, small_dir):
    texts = dict(given("documents", "doc_id", "text", size="sf0.001"))
    n_words = Counter()
    for doc_id, start, end in brute_force_repeated_passages(texts, 51):
        n_words[doc_id] += end - start
    assert collect_sorted_rows(repeated_span_report(spark, small_dir)) == [
        (
            doc_id,
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        + (n_words[doc_id], bool(spans or n_words[doc_id]))
        for doc_id, size, spans, cleaned in brute_force_remove_repeats(texts, 400)
    ]


def test_report_flags_passages_too_short_to_remove(spark, tmp_path):
    passage, shorter = (
        " ".join(f"{c}{n}" for n in range(k)) for c, k in [("a", 51), ("b", 50)]
    )
    texts = [
        f"one {passage} two",
        f"three {passage}",
        f"four {shorter}",
        f"{shorter} five",
    ]
    texts += ["x" * 401, generate_text(4, 200), None]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    report_df = repeated_span_report(spark, write_corpus(tmp_path, documents=rows))
    assert collect_sorted_rows(
        report_df.select("doc_id", "n_removed", "n_passage_words", "has_repeats")
    ) == [
        (0, 0, 51, True),
        (1, 0, 51, True),
        (2, 0, 0, False),
        (3, 0, 0, False),
        (4, 401, 0, True),
        (5, 0, 0, False),
        (6, 0, 0, False),
    ]


def test_removal_handles_edge_cases_and_threshold_length_repeats(spark):
    first, second, third = (
        generate_text(n, 99).encode("ascii", "ignore").decode() for n in (5, 6, 7)
    )
    texts = [f"<{first[:400]}>", first[:400], f"<{second[:399]}>", f"[{second[:399]}]"]
    texts += [
        third[:200],
        third[200:400],
        third[:400],
        "ab" * 201,
        "é" * 200,
        "y" * 401,
        "z" * 400,
    ]
    rows = [
        *make_edge_case_rows(),
        (99, generate_text(1, 200_000)[60_000:140_000]),
        *enumerate(texts, start=100),
    ]
    sorted_df = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    actual = collect_sorted_rows(remove_repeated_spans(sorted_df))
    assert actual == list(brute_force_remove_repeats(deduplicate_by_id(rows), 400))
    spans = [row[2] for row in actual if 100 <= row[0] < 111]
    assert spans == [
        [(1, 401)],
        [(0, 400)],
        [],
        [],
        [],
        [],
        [],
        [(0, 402)],
        [],
        [(0, 401)],
        [],
    ]


@pytest.mark.parametrize(("length", "bucket_suffixes"), [(13, 2**20), (61, 100)])
def test_removes_dense_repeats_with_skewed_anchors(
    spark, salted_keys, length, bucket_suffixes
):
    rng = random.Random(length)
    passage = generate_text(8, 8)

    def make_noise(max_chars):
        return "".join(rng.choices("ab", [5, 1], k=rng.randrange(max_chars)))

    texts = [make_noise(90) + passage + make_noise(90) for _ in range(150)] + [
        make_noise(900) for _ in range(20)
    ]
    texts += [make_noise(9) * 30 for _ in range(10)] + [passage * 2] * 50
    result_df = remove_repeated_spans(
        documents(spark, list(enumerate(texts))), length, bucket_suffixes
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_remove_repeats(dict(enumerate(texts)), length)
    )
    assert all(salted_keys[:2])


def test_finds_passages_in_edge_case_rows_and_across_line_breaks(spark):
    first = generate_text(5, 51).split()
    second = generate_text(6, 60).split()
    texts = [
        " ".join(first),
        "\n\t".join(["x", *first, "y", *first]),
        " ".join(first * 2),
    ]
    texts += [
        " ".join(second[:30]),
        " ".join(second[30:]),
        " ".join(second),
        "a " * 52,
        "b " * 51,
    ]
    rows = [
        *make_edge_case_rows(),
        (99, generate_text(1, 200_000)[60_000:640_000]),
        *enumerate(texts, start=100),
    ]
    sorted_df = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    actual = collect_sorted_rows(find_repeated_passages(sorted_df))
    assert actual == list(brute_force_repeated_passages(deduplicate_by_id(rows), 51))
    spans = [row for row in actual if row[0] >= 100]
    assert spans == [
        (100, 0, 51),
        (101, 1, 52),
        (101, 53, 104),
        (102, 0, 102),
        (106, 0, 52),
    ]


def test_texts_without_words_have_no_passages(spark):
    assert find_repeated_passages(
        documents(spark, [(1, None), (2, ""), (3, " \n")])
    ).isEmpty()


def test_finds_dense_passages_with_skewed_anchors(spark):
    rng = random.Random(0)
    passage = generate_text(8, 9).split()

    def make_noise(max_words):
        return rng.choices(
            ["a", "a-much-longer-word"], [5, 1], k=rng.randrange(max_words)
        )

    word_lists = [make_noise(30) + passage + make_noise(30) for _ in range(150)] + [
        make_noise(300) for _ in range(20)
    ]
    texts = dict(enumerate(map(" ".join, word_lists + [passage * 2] * 50)))
    result_df = find_repeated_passages(documents(spark, list(texts.items())), 17, 100)
    assert collect_sorted_rows(result_df) == list(
        brute_force_repeated_passages(texts, 17)
    )
