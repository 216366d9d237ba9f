"""Test quality metrics against a Python reference, plus rule ordering and short-circuiting."""

import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted_rows
from tests.llm.samples import documents, given, make_edge_case_rows, generate_text
from tillroll.llm.quality import RULES, Measures, Rule, evaluate_quality, order_rules
from tillroll.llm.queries import quality_report

BASIC_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


@settings(max_examples=300, deadline=None)
@for_all(
    st.lists(st.text(st.sampled_from("aaé#   \n\n\r\u00a0"), max_size=60), min_size=1)
)
def test_metrics_match_python_reference(texts):
    metrics = Measures(pa.array(["skipped", *texts])[1:])
    assert list(zip(*(getattr(metrics, name) for name in BASIC_METRICS))) == list(
        map(measured, texts)
    )


def test_computes_metrics_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    result_df = evaluate_quality(documents(spark, rows), RULES, BASIC_METRICS)
    expected = Counter((doc_id, *measured(text or "")) for doc_id, text in rows)
    assert Counter(row[:-1] for row in collect_sorted_rows(result_df)) == expected


# Synthetic texts keyed by the rule that should reject them (None passes every rule).
LOW_QUALITY_TEXTS = {
    "too_short": "only nine words are not enough to be kept",
    "repeated_phrases": f"{generate_text(1, 30)} {generate_text(1, 30)}",
    "repeated_lines": "".join(f"line{i}\nonce\nagain\n" for i in range(20)),
    "stuttering": " ".join(f"word{i} word{i}" for i in range(20)),
    "many_symbols": " | ".join(generate_text(1, 30).split()),
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(f"{'long' * 4}{i}" for i in range(20)),
    "few_letters": " ".join(str(1000 + i) for i in range(20)),
    "shouting": generate_text(1, 30).upper(),
    None: generate_text(1, 30),
}


@pytest.mark.parametrize("rules", [RULES, RULES[::-1]])
def test_each_rule_rejects_its_sample_regardless_of_order(spark, rules):
    result_df = evaluate_quality(
        documents(spark, list(enumerate(LOW_QUALITY_TEXTS.values()))), rules
    )
    assert collect_sorted_rows(result_df) == list(enumerate(LOW_QUALITY_TEXTS))


def test_count_at_threshold_passes():
    filler = [f"word{i}" for i in range(40)]
    texts = [" ".join([*"abcde", *filler[:n], *"abcde"]) for n in (40, 39)]
    assert RULES[1].rejects(Measures(pa.array(texts))).tolist() == [False, True]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_predicate(metrics):
        deadline = time.thread_time() + 0.2
        while time.thread_time() < deadline:
            pass
        return metrics.n_words < 80

    rules = [
        Rule("idle", lambda metrics: metrics.n_words < 0),
        Rule("slow", slow_predicate),
        Rule("fast", lambda metrics: metrics.n_words < 40),
    ]
    docs_df = documents(spark, [(n, generate_text(n, n)) for n in range(100)])
    assert [rule.name for rule in order_rules(docs_df, rules)] == [
        "fast",
        "slow",
        "idle",
    ]
    assert order_rules(documents(spark, []), rules) == rules


def test_later_rules_skip_rejected_rows(spark):
    def downstream_predicate(metrics):
        assert (metrics.n_words >= 10).all()
        return metrics.n_words > 12

    docs_df = documents(spark, [(n, generate_text(n, n)) for n in (5, 11, 15)])
    result_df = evaluate_quality(
        docs_df.coalesce(1), [RULES[0], Rule("picky", downstream_predicate)]
    )
    assert collect_sorted_rows(result_df) == [
        (5, "too_short"),
        (11, None),
        (15, "picky"),
    ]


def test_quality_report_matches_reference_metrics_and_labels(spark, typical_dir):
    report = collect_sorted_rows(quality_report(spark, typical_dir))
    expected = sorted(
        (i, *measured(text)) for i, text in given("documents", "doc_id", "text")
    )
    assert [row[:7] for row in report] == [
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected
    ]
    assert not any(base_failed and passed for *_, base_failed, passed in report)
    labels = dict(given("labels", "doc_id", "quality"))
    matches = [
        row[7] == labels[row[0]] for row in report if row[0] in labels and not row[6]
    ]
    assert len(matches) > 300 and sum(matches) >= 0.99 * len(matches)
