"""Test secret patterns against Python regexes, and the tagger by brute force and on held-out text.

All credentials in this file are fake.
"""

import hashlib
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.samples import documents, given, make_edge_case_rows, generate_text
from tillroll.llm import secrets
from tillroll.llm.crf import OUTSIDE, TAGS, Crf
from tillroll.llm.queries import secret_report
from tillroll.llm.secret_examples import make_example
from tillroll.llm.secret_features import extract_token_features
from tillroll.llm.tasks import SLICE_BYTES

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_spans_by_regex(text):
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [
        (kind, *m.span()) for kind, matches in matches_by_kind.items() for m in matches
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@pytest.fixture(scope="module")
def tagger(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 100)) for doc_id in range(50)]
    )
    return secrets.fit_tagger(secrets.inject_synthetic_secrets(docs_df))


class TestField:
    @staticmethod
    def random_case(seed):
        rng = np.random.default_rng(seed)
        weights = rng.normal(size=(6, 3)) + [seed % 4, 0, 0]
        bounds = np.cumsum([0, *rng.integers(1, 6, 5)])
        model = Crf(weights, 2 * rng.normal(size=(3, 3)))
        return model, rng.integers(0, 6, (2, bounds[-1])), bounds

    @staticmethod
    def path_scores(model, features):
        scores = model.emissions(features)
        return {
            path: scores[range(len(path)), path].sum()
            + sum(
                model.transitions[step] for step in pairwise([OUTSIDE, *path, OUTSIDE])
            )
            for path in product(TAGS, repeat=len(scores))
        }

    @pytest.mark.parametrize("seed", range(20))
    def test_viterbi_finds_highest_scoring_path(self, seed):
        model, features, bounds = self.random_case(seed)
        tags = model.decode(features, bounds)
        for start, end in pairwise(bounds):
            scores = self.path_scores(model, features[:, start:end])
            assert scores[tuple(tags[start:end])] == pytest.approx(max(scores.values()))

    def test_gradient_matches_finite_differences(self):
        model, features, bounds = self.random_case(0)
        tags = np.random.default_rng(1).integers(0, 3, bounds[-1])

        def log_likelihood():
            total = 0
            for start, end in pairwise(bounds):
                scores = self.path_scores(model, features[:, start:end])
                total += scores[tuple(tags[start:end])] - np.logaddexp.reduce(
                    list(scores.values())
                )
            return total

        baseline = log_likelihood()
        grads = model.gradient(features, tags, bounds)
        for params, grad in zip((model.weights, model.transitions), grads):
            for index in np.ndindex(params.shape):
                params[index] += 1e-6
                assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                    grad[index], abs=1e-4
                )
                params[index] -= 1e-6


def test_patterns_match_reference_on_edge_case_rows(spark, tagger):
    texts = [
        f"😀é TOKEN' :  \"{'ab12' * 8}\" AKIA{'Q' * 11} AKIA{'Q' * 12} {'f' * 31}",
        "apikey=1234567 secret=token=12345678 passwd=token: 12345678 to\u212aen=12345678",
        "password\t=12345678 paſſword=12345678",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    actual = [
        (doc_id, tuple(span[:3] for span in spans if span.kind != secrets.TAGGED))
        for doc_id, spans in secrets.scan_secrets(
            documents(spark, rows), tagger
        ).collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, find_spans_by_regex(text or "")) for doc_id, text in rows
    )
    assert dict(actual)[100] == (("assign", 3, 46), ("hex", 14, 46), ("access", 64, 80))


def test_tagger_generalizes_to_held_out_examples(spark, tagger):
    examples = [
        make_example(10**6 + seed, generate_text(1000 + seed, 80).split())
        for seed in range(500)
    ]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    scanned_rows = secrets.scan_secrets(docs_df, tagger).collect()
    spans = [(doc_id, span) for doc_id, doc_spans in scanned_rows for span in doc_spans]
    predicted = {
        (doc_id, span.start, span.end)
        for doc_id, span in spans
        if span.kind == "tagged"
    }
    assert len(predicted & expected) >= 0.93 * max(len(expected), len(predicted))


def test_long_line_is_decoded_in_short_segments(spark, tagger):
    filler = generate_text(5, 100_000).replace("\n", " ")
    key = "x9Qw7Lk2Pz8Rt4Vb6Nm1Jh3Gd5"
    line = f"{filler} Bearer {key} {filler}"
    (row,) = secrets.scan_secrets(documents(spark, [(1, line)]), tagger).collect()
    assert [line[span.start : span.end] for span in row.spans] == [key]
    scores = tagger.emissions(extract_token_features(pa.array([line])).features)
    outside_indices = np.flatnonzero(tagger.surely_outside(scores))
    assert np.diff(outside_indices, prepend=0, append=len(scores)).max() < 200


def test_tags_every_chunk_of_long_text(spark, tagger):
    keys = [f"x9Qw7Lk2Pz8Rt4Vb6Nm1Jh3Gd{i}" for i in range(50)]
    filler = generate_text(6, 8_000)
    text = "".join(f"Bearer {key}\n{filler}\n" for key in keys)
    (row,) = secrets.scan_secrets(documents(spark, [(1, text)]), tagger).collect()
    assert len(text) > 2 * SLICE_BYTES
    assert [text[span.start : span.end] for span in row.spans] == keys


def test_tagger_features_are_independent_of_chunking(monkeypatch):
    class RecordingTagger(list):
        def decode(self, features, bounds):
            self.append(features)
            return np.full(features.shape[1], OUTSIDE)

    texts = pa.array(
        [
            generate_text(1, 600) + "\n\n" + "f(x[0], {y: 1});\n" * 100,
            "",
            generate_text(2, 30),
        ]
    )
    recorder = RecordingTagger()
    monkeypatch.setattr(secrets, "SLICE_BYTES", 500)
    assert (
        list(secrets._predict_char_spans(texts, recorder)) == [] and len(recorder) > 2
    )
    assert (np.hstack(recorder) != extract_token_features(texts).features).sum() == 0


def test_redacts_secrets_in_handwritten_examples(spark, tagger):
    clean_text = (
        "Call +1 (017) 555-7713 or write to kim.34@mail7.example.com about order 9807915762804490, "
        "see https://example.org/docs/2024/intro.html. The password is required; a token of thanks."
    )
    cases = {
        None: None,
        "": "",
        clean_text: clean_text,
        f'é token = "{"0a1b" * 10}" é': 'é token = "[SECRET]" é',
        "send Bearer x9Qw7Lk2Pz8Rt4Vb6Nm1Jh3Gd5 along": "send Bearer [SECRET] along",
        "and then the password is Walnut8841 for now": "and then the password is [SECRET] for now",
    }
    redacted_df = secrets.redact_secrets(
        documents(spark, list(enumerate(cases))), tagger
    )
    expected = [(after, after != before) for before, after in cases.items()]
    assert [row[1:] for row in collect_sorted_rows(redacted_df)] == expected


def test_report_lists_pattern_matches_with_few_tagger_mismatches(spark, typical_dir):
    texts = dict(given("documents", "doc_id", "text"))
    n_mismatches = 0
    report = collect_sorted_rows(secret_report(spark, typical_dir))
    assert [row[0] for row in report] == sorted(texts)
    for doc_id, *counts, digest, spans in report:
        expected = find_spans_by_regex(texts[doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in secrets.PATTERNS
        ]
        assert digest == hashlib.sha256(serialized.encode()).hexdigest()
        assert (
            ",".join(span for span in spans.split(",") if secrets.TAGGED not in span)
            == serialized
        )
        n_mismatches += spans.count(secrets.TAGGED) != counts[0]
    assert n_mismatches <= 2
