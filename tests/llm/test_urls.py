"""Test URL lists on handwritten cases, and mined rules against brute-force itemset counts.

All URLs are synthetic.
"""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.samples import run_reference_sql, with_conflicting_columns
from tillroll.llm.queries import URL_LIST, url_verdicts
from tillroll.llm.urls import (
    ALLOW,
    BLOCK,
    UrlListEntry,
    apply_url_list,
    classify_urls,
    mine_rules,
)


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, {"page_id": "bigint", "url": "string"}, rows)
    )


def create_labelled_df(spark, rows):
    df = create_df(spark, {"url": "string", "blocked": "int"}, rows)
    return with_conflicting_columns(df.withColumn("blocked", df["blocked"] > 0))


def generate_labelled_urls(seed, count):
    """Yield (url, tokens, is_spam), labelling casino hosts and shop ``/free`` paths as spam."""
    rng = random.Random(seed)
    for _ in range(count):
        site = rng.choice(["casino", "shop", "news", "wiki", "blog"])
        tld = rng.choice(["org", "info"])
        section = rng.choice(["free", "about", "help"])
        tokens = sorted([f"host:{site}", f"host:{tld}", f"path:{section}"])
        is_spam = site == "casino" or (site, section) == ("shop", "free")
        yield f"https://{site}.{tld}/{section}/{rng.randrange(999)}", tokens, is_spam


def test_longest_matching_entry_takes_precedence(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "http://example.com": ("example.com", "", None, ALLOW),
        "http://COM/?a/en/": ("com", "/", "com/", ALLOW),
        "http://a.Example.com/en/x#y": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.net/ES/": ("a.net", "/ES/", None, ALLOW),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "://É.net/fr/\n?u=http://b.com/": ("É.net", "/fr/\n", "net/fr/", BLOCK),
        "http://a.net/fr/"
        + "x/" * 50_000: ("a.net", "/fr/" + "x/" * 50_000, "net/fr/", BLOCK),
    }
    rows = [*enumerate(cases), (0, None), (None, "http://example.com")]
    result_df = classify_urls(
        pages(spark, rows), URL_LIST, mine_rules(create_labelled_df(spark, []))
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        (page_id, *cases[url], None) for page_id, url in rows
    )


def test_equal_length_matches_use_first_entry(spark):
    entries = [UrlListEntry(BLOCK, "a.org"), UrlListEntry(ALLOW, "org", "/b/")]
    pages_df = pages(spark, [(1, "http://a.org/b/")])
    verdicts = [
        apply_url_list(pages_df, url_list).first().verdict
        for url_list in (entries, entries[::-1])
    ]
    assert verdicts == [BLOCK, ALLOW]


def test_mines_minimal_confident_rules_that_generalize(spark):
    # Flip one label in forty to simulate label noise.
    ground_truth = enumerate(generate_labelled_urls(1, 900))
    train = [
        (url, tokens, is_spam != (n % 40 == 0))
        for n, (url, tokens, is_spam) in ground_truth
    ]
    total_counts = Counter()
    blocked_counts = Counter()
    for _, tokens, is_blocked in train:
        for subset in (
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ):
            total_counts[subset] += 1
            blocked_counts[subset] += is_blocked
    valid = {
        itemset
        for itemset, n in blocked_counts.items()
        if n >= 10 and n / total_counts[itemset] >= 0.9
    }
    minimal = [
        itemset
        for itemset in valid
        if not valid & set(combinations(itemset, len(itemset) - 1))
    ]

    rows = [(url, int(is_blocked)) for url, _, is_blocked in train]
    rows += [(train[0][0], None), (None, 1)]
    rules_df = mine_rules(create_labelled_df(spark, rows))
    assert collect_sorted_rows(rules_df.drop("rarest")) == sorted(
        (
            list(itemset),
            blocked_counts[itemset],
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal
    )
    held_out = list(generate_labelled_urls(2, 300))
    pages_df = pages(
        spark, [(page_id, url) for page_id, (url, _, _) in enumerate(held_out)]
    )
    result_df = classify_urls(pages_df, [UrlListEntry(ALLOW, "casino.org")], rules_df)
    assert [row[4] == BLOCK for row in collect_sorted_rows(result_df)] == [
        is_spam and "casino.org" not in url for url, _, is_spam in held_out
    ]


def test_rules_are_mined_and_scored_on_all_tokens_of_long_urls(spark):
    long_url = "http://site.org/" + "/".join(a + b for a in "abcdef" for b in "ghijk")
    rows = [
        (f"{long_url}/casino", 1),
        (f"{long_url}/free", 0),
        ("http://site.org/free", 1),
    ] * 20
    rules_df = mine_rules(create_labelled_df(spark, rows))
    assert collect_sorted_rows(rules_df.drop("rarest")) == [(["path:casino"], 20, 1.0)]


def test_low_confidence_tokens_combine_into_rule_in_long_urls(spark):
    long_url = "http://site.org/" + "/".join(a + b for a in "abcdef" for b in "ghijk")
    rows = [(f"{long_url}/shop/free", 1)] * 20 + [
        (f"{long_url}/shop", 0),
        (f"{long_url}/free", 0),
    ] * 10
    rows += [("http://other.net/shop", 0), ("http://other.net/free", 0)] * 170
    rules_df = mine_rules(create_labelled_df(spark, rows))
    assert collect_sorted_rows(rules_df.drop("rarest")) == [
        (["path:free", "path:shop"], 20, 1.0)
    ]
    unlisted_df = pages(
        spark, [(1, "http://new.info/free/shop"), (2, "http://new.info/free")]
    )
    assert [
        row[4] for row in collect_sorted_rows(classify_urls(unlisted_df, [], rules_df))
    ] == [BLOCK, ALLOW]


@pytest.mark.parametrize("basket_tokens", [3, 12])
def test_mined_rules_are_independent_of_basket_size(spark, basket_tokens):
    rng = random.Random(3)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    for _ in range(400):
        groups = ["a", "b", "c", "d", "e", "fg", "xyz"]
        words = [word for group in groups if rng.random() < 0.5 for word in group]
        is_spam = (
            {"a", "b", "f"} <= set(words) or {"f", "x"} <= set(words) or "e" in words
        )
        is_blocked = is_spam != (rng.random() < 1 / 40)
        rows.append((f"http://site/{'/'.join(words)}", int(is_blocked)))
        tokens = ["host:site", *(f"path:{word}" for word in words)]
        for subset in (
            itemset
            for n in range(len(tokens))
            for itemset in combinations(tokens, n + 1)
        ):
            total_counts[subset] += 1
            blocked_counts[subset] += is_blocked
    valid = {
        itemset
        for itemset, n in blocked_counts.items()
        if n >= 10 and n / total_counts[itemset] >= 0.9
    }
    minimal = [
        itemset
        for itemset in valid
        if not valid & set(combinations(itemset, len(itemset) - 1))
    ]

    rules_df = mine_rules(create_labelled_df(spark, rows), basket_tokens=basket_tokens)
    assert max(map(len, minimal)) > 2
    assert collect_sorted_rows(rules_df.drop("rarest")) == sorted(
        (
            list(itemset),
            blocked_counts[itemset],
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal
    )


def test_url_list_verdicts_match_reference_sql(spark, typical_dir):
    actual = collect_sorted_rows(url_verdicts(spark, typical_dir))
    list_verdicts = [(*row[:4], row[3] and row[4]) for row in actual]
    assert list_verdicts == run_reference_sql(url_verdicts, typical_dir)
    assert {row[4] for row in actual} == {ALLOW, BLOCK}
