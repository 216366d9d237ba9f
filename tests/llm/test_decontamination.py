"""Test retrieval against exhaustive scoring, and leak detection against injected benchmark items."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.samples import (
    documents,
    replace_words,
    given,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from tillroll.llm.queries import benchmark_leaks
from tillroll.llm.wand import BlockMaxIndex


def create_items_df(spark, rows):
    schema = {"item_id": "bigint", "question": "string", "answer": "string"}
    return with_conflicting_columns(create_df(spark, schema, rows))


@pytest.mark.parametrize("threshold", [1, 150, 300])
def test_wand_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(threshold)
    has_term = rng.random((60, 200)) < 0.8 / np.arange(1, 61)[:, None]
    has_term[:, 0] = True
    weights = has_term * rng.integers(1, 100, has_term.shape)
    queries = rng.random((300, 60)) < rng.random((300, 1))
    index = BlockMaxIndex(*np.nonzero(weights), weights[has_term])
    offsets = np.cumsum([0, *queries.sum(axis=1)])
    scores = queries @ weights
    expected = [
        (*position, scores[position])
        for position in zip(*np.nonzero(scores >= threshold))
    ]
    assert (
        list(index.search(np.nonzero(queries)[1], offsets, threshold)) == expected != []
    )


def test_query_flags_exactly_the_contaminated_documents(spark, typical_dir):
    items = sorted(given("benchmark", "item_id", "text"))
    expected = []
    for doc_id, text in sorted(given("documents", "doc_id", "text")):
        leaked_ids = [str(item_id) for item_id, item in items if item in text]
        expected.append(
            (doc_id, bool(leaked_ids), len(leaked_ids), ",".join(leaked_ids))
        )
    assert collect_sorted_rows(benchmark_leaks(spark, typical_dir)) == expected


@pytest.mark.parametrize("shard_words", [10**6, 700])
def test_detects_injected_items_at_any_offset(spark, shard_words):
    items = [
        (item_id, generate_text(500 + item_id, 30), generate_text(600 + item_id, 10))
        for item_id in range(30)
    ]
    items += [(30, generate_text(530, 300), None), (31, None, None), (32, "the of", "")]
    items.append((None, generate_text(3, 40), ""))
    _, question, answer = items[0]
    injected = {
        100: f"{question} {answer}".upper().replace(" ", " “"),
        101: question,
        102: replace_words(f"{question} {answer}", 1, 1),
        103: " ".join(reversed(f"{question} {answer}".split())),
        104: " ".join(question.split()[:7]),
        105: f"{generate_text(9, 50)} {items[30][1]}",
        106: f"{generate_text(1, 200_000)} {question} {answer}",
    }
    injected |= {
        200 + n: f"{generate_text(8, n)} {question} {answer} {generate_text(9, 99)}"
        for n in range(130)
    }
    docs = documents(spark, [*make_edge_case_rows(), *injected.items()])
    leaks = collect_sorted_rows(
        find_leaks(docs, create_items_df(spark, items), shard_words=shard_words)
    )
    leaks_by_doc = {row[0]: row[1:] for row in leaks}
    assert len(leaks_by_doc) == len(leaks) and set(leaks_by_doc) == {
        None,
        *injected,
    } - {103, 104}
    assert all(
        leaks_by_doc[doc_id] == (0, 1.0, 1.0, 1.0)
        for doc_id in [100, 106, *range(200, 330)]
    )
    assert leaks_by_doc[101][2:] == (1.0, 0.0) and leaks_by_doc[105] == (
        30,
        1.0,
        1.0,
        None,
    )
    assert leaks_by_doc[None] == (None, 1.0, 1.0, None)


def test_detects_excerpts_from_any_part_of_long_item(spark):
    words = generate_text(700, 600).split()
    other_items = [
        (item_id, generate_text(700 + item_id, 40), "") for item_id in range(1, 20)
    ]
    items_df = create_items_df(spark, [(0, " ".join(words), "Yes."), *other_items])
    excerpts = {start: words[start : start + 70] for start in range(0, 530, 9)}
    negatives = {-1: words[100:112], -2: sorted(words[100:300])}
    rows = [
        (doc_id, f"{generate_text(8, 90)} {' '.join(snippet)} {generate_text(9, 90)}")
        for doc_id, snippet in (excerpts | negatives).items()
    ]
    leaks_df = find_leaks(documents(spark, rows), items_df)
    assert collect_sorted_rows(leaks_df.select("doc_id", "item_id")) == [
        (start, 0) for start in excerpts
    ]


def brute_force_leaks(rows, items):
    """Compare all pairs and yield (doc id, item id, question overlap, answer overlap) per leak."""

    def tokenize(text):
        return re.findall(r"\w+", text.lower())

    def get_ngrams(text):
        return list(zip(*(tokenize(text)[offset:] for offset in range(4))))

    ngrams_by_doc = {doc_id: set(get_ngrams(text)) for doc_id, text in rows}
    for item_id, question, answer in items:
        item_ngrams, n_question_words = get_ngrams(f"{question} {answer}"), len(
            tokenize(question)
        )
        for doc_id, doc_ngrams in ngrams_by_doc.items():
            overlap_mask = (
                np.convolve([ngram in doc_ngrams for ngram in item_ngrams], [1] * 4) > 0
            )
            part_masks = (
                overlap_mask[:n_question_words],
                overlap_mask[n_question_words:],
            )
            if any(
                mask.sum() >= 25 or (mask.sum() >= 8 and mask.mean() >= 0.6)
                for mask in (overlap_mask, *part_masks)
            ):
                yield doc_id, item_id, *(mask.mean() for mask in part_masks)


def test_find_leaks_matches_brute_force(spark):
    sizes = [(8, 55), (55, 8), (10, 300), (20, 20), (6, 6), (15, 45)]
    items = [
        (n, generate_text(800 + n, q), generate_text(900 + n, a))
        for n, (q, a) in enumerate(sizes)
    ]
    items.append((6, "ha ho " * 6, generate_text(906, 50)))
    snippets = [part for _, *parts in items for part in parts]
    for _, question, answer in items:
        words = f"{question} {answer}".split()
        for length in (7, 8, 9, 12, 24, 25):
            snippets += [
                " ".join(words[start : start + length]) for start in range(len(words))
            ]
        snippets += [
            replace_words(" ".join(words), seed, len(words) // 6) for seed in range(10)
        ]
        fragments = [" ".join(words[start : start + 4]) for start in range(0, 35, 5)]
        snippets.append(f" {generate_text(7, 300)} ".join(fragments))
    rows = [
        (n, f"{generate_text(8, n % 130)} {text} {generate_text(9, 30)}")
        for n, text in enumerate(snippets)
    ]
    actual = collect_sorted_rows(
        find_leaks(documents(spark, rows), create_items_df(spark, items)).drop("score")
    )
    expected = sorted(brute_force_leaks(rows, items))
    assert len(actual) == len(expected) > 0
    assert actual == expected


def test_detects_short_items_and_cjk_text(spark):
    # The questions and answers are synthetic test data.
    items = [
        (0, "Which river crosses Zembla?", "The Onhava."),
        (1, "Photosynthetic bacteria?", ""),
        (2, "小明有三个苹果，又买了五个，他现在一共有几个苹果？", "八个"),
        (3, "𠮷田さんは毎朝どの電車で会社へ行きますか", "急行です"),
        (4, "Is it so?", "Yes."),
    ]
    snippets = [
        "which river crosses ZEMBLA - the Onhava",
        "photosynthetic bacteria",
        "请看题目小明有三个苹果,又买了五个,他现在一共有几个苹果然后回答",
        "問題𠮷田さんは毎朝どの電車で会社へ行きますか急行ですね",
        "Is it so? Yes.",
        "Which river crosses Zembla? Who crosses Zembla, the Onhava?",
        "小明有三个梨",
    ]
    rows = [
        (n, f"{generate_text(8, 40)} {text} {generate_text(9, 40)}")
        for n, text in enumerate(snippets)
    ]
    leaks_df = find_leaks(documents(spark, rows), create_items_df(spark, items)).drop(
        "score"
    )
    assert collect_sorted_rows(leaks_df) == [
        (0, 0, 1, 1),
        (1, 1, 1, None),
        (2, 2, 1, 0),
        (3, 3, 1, 1),
    ]


def test_score_is_normalized_by_item_bm25_self_score(spark):
    texts = ["a a b c d e f g h i", "a b x y z u v w", "a k l m n o p q r s t j"]
    term_counts = [Counter(text.split()) for text in texts]
    avg_length = 10

    def score_term(term):
        doc_freq = sum(term in counts for counts in term_counts)
        term_freq = term_counts[0][term]
        idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * term_counts[0].total() / avg_length))
        )

    items_df = create_items_df(
        spark, [(item_id, text, "") for item_id, text in enumerate(texts)]
    )
    docs = documents(
        spark, [(1, "a a b c d e f g"), (2, "clean"), (2, "clean"), (None, None)]
    )
    (leak,) = find_leaks(docs, items_df).collect()
    expected = sum(map(score_term, "abcdefg")) / sum(map(score_term, term_counts[0]))
    assert (leak.score, leak.question_overlap) == (
        pytest.approx(expected, abs=1e-4),
        0.8,
    )
    assert collect_sorted_rows(drop_contaminated(docs, items_df).select("doc_id")) == [
        (2,),
        (2,),
        (None,),
    ]


def test_splits_item_into_question_and_answer(spark):
    texts = [
        "Why? Say. ANSWER: so. Yes",
        "Is it 1.5? It is. Yes",
        "One. Two. Three.",
        "One.",
        None,
    ]
    benchmark_df = create_df(
        spark, {"item_id": "bigint", "text": "string"}, list(enumerate(texts))
    )
    answers = [
        row[2] for row in collect_sorted_rows(split_questions_and_answers(benchmark_df))
    ]
    assert answers == [" so. Yes", " It is. Yes", " Three.", "", ""]
