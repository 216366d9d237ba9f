"""Test the license join against a brute-force comparison of every block with every template."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_reference_sql,
    write_corpus,
)
from tillroll.llm.license_templates import PHRASES, TEMPLATES
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.queries import license_report


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_license_matches(text, percent):
    words = tokenize(text)
    templates = [*TEMPLATES, *PHRASES]
    stride = max(len(tokenize(template.text)) for template in templates)
    bigrams = list(pairwise(words))
    blocks = {
        start: set(bigrams[start : start + 2 * stride])
        for start in range(0, len(words), stride)
    }
    matches = set()
    for template in templates:
        template_bigrams = set(pairwise(tokenize(template.text)))
        required = {
            bigram
            for phrase in template.phrases.split(";")
            for bigram in pairwise(tokenize(phrase))
        }
        for start, block in blocks.items():
            if (
                100 * len(template_bigrams & block) >= percent * len(template_bigrams)
                and required <= block
            ):
                matches.add(
                    (
                        start,
                        template.label,
                        len(template_bigrams & block) / len(template_bigrams),
                    )
                )
    return len(words), tuple(sorted(matches))


@pytest.mark.parametrize("percent", [50, 80])
def test_scan_licenses_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    rows = make_edge_case_rows()
    for i in range(100, 400):
        notice = [
            word for word in rng.choice(TEMPLATES).text.split() if rng.random() > 0.1
        ]
        rows.append(
            (i, " ".join([generate_text(i, i % 90), *notice, generate_text(-i, 30)]))
        )
    actual = scan_licenses(documents(spark, rows), percent=percent).collect()
    assert Counter(
        (row.doc_id, row.n_words, tuple(row.matches)) for row in actual
    ) == Counter(
        (doc_id, *brute_force_license_matches(text, percent)) for doc_id, text in rows
    )
    assert 50 < sum(bool(row.matches) for row in actual) < 300


def test_reports_known_phrases_and_notices(spark, tmp_path):
    texts = [
        None,
        "CC-BY-NC; cc by nc. Under\nthe MIT license",
        "under the mité license, all rights  RESERVED",
        "Permission is hereby given, free of charge, to any person obtaining a copy of this\n"
        "software and associated documentation files (the Software), to deal in the\n"
        "Software without restriction",
        "under the GNU General Public License, version 2",
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    corpus_dir = write_corpus(tmp_path, documents=rows)
    assert collect_sorted_rows(license_report(spark, corpus_dir)) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 10, 3, 0, 6, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (2, 7, 0, None, None, "", "all-rights-reserved", 1.0),
        (3, 29, 0, None, None, "", "mit", 25 / 27),
        (4, 8, 0, None, None, "", "gpl-2", 1.0),
    ]


def test_query_matches_reference_sql_and_adds_labels(spark, typical_dir):
    actual = collect_sorted_rows(license_report(spark, typical_dir))
    assert [row[:6] for row in actual] == run_reference_sql(license_report, typical_dir)
    assert {"gpl-3", "all-rights-reserved", "mit"} <= {row[6] for row in actual}
