"""Classify URLs with an allow/block list, falling back to association rules mined from labels.

Uses only DataFrame operations and Spark's built-in FP-growth, so no Python runs on the executors.
Rule mining follows Liu, Hsu and Ma, "Integrating Classification and Association Rule Mining",
1998.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import create_literal_df, lower_ascii, text_or_empty
from tillroll.operators.joins import lookup_join, salted_join
from tillroll.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RULE_SCHEMA = "tokens array<string>, rarest string, support bigint, confidence double"


class UrlListEntry(NamedTuple):
    """An allow/block verdict for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_url_list(pages: DataFrame, url_list: Sequence[UrlListEntry]) -> DataFrame:
    """Return ``page_id``, ``url``, the parsed URL parts and the matching ``rule`` and ``verdict``.

    The longest matching entry takes precedence, with ties broken by list order. ``rule`` and
    ``verdict`` are null if no entry matches.
    """
    best_match = F.lit(None).cast("array<string>")
    for entry in sorted(
        reversed(url_list), key=lambda entry: len(entry.host + entry.path)
    ):
        best_match = F.when(
            _matches_entry(entry), F.lit([entry.host + entry.path, entry.verdict])
        ).otherwise(best_match)
    parsed = _parse_urls(pages, "page_id", "url")
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def classify_urls(
    pages: DataFrame, url_list: Sequence[UrlListEntry], learned_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``learned_rule`` per row.

    A URL that matches no entry in ``url_list`` is blocked if it contains all tokens of a rule from
    :func:`mine_rules`, and allowed otherwise. ``learned_rule`` is the matching rule with the
    highest confidence, with ties broken by name. A URL that is null or lacks ``://`` has an empty
    host and path. Duplicate rows and rows with a null ID are classified like any other. Extra
    columns are ignored, and empty input returns no rows.
    """
    parsed = apply_url_list(pages, url_list)
    is_unlisted = F.col("rule").isNull()
    unlisted = materialize(
        parsed.filter(is_unlisted).select("tokens").distinct(), "unlisted-urls"
    )
    best_rules = _select_best_rules(unlisted, learned_rules)
    learned_rule = F.when(is_unlisted, F.col("learned_rule"))
    verdict = F.coalesce(
        "verdict", F.when(learned_rule.isNotNull(), BLOCK), F.lit(ALLOW)
    )
    joined = lookup_join(parsed, best_rules, ["tokens"], "left", spread_by=["page_id"])
    return joined.withColumns(
        {"verdict": verdict, "learned_rule": learned_rule}
    ).select("page_id", "host", "path", "rule", "verdict", "learned_rule")


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_count: int = 10,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine sets of URL ``tokens`` that predict ``blocked`` from all (url, blocked) rows.

    The blocked rows matching a rule must number at least ``min_count`` and make up at least
    ``min_support`` of all rows and ``min_confidence`` of the matching rows. A rule is dropped as
    redundant if it still qualifies with one token removed. Unlabelled rows are ignored, and
    duplicate rows are counted separately. Empty input returns no rules.

    FP-growth generates candidates from the blocked rows, which are then scored on all rows. Since
    n frequent tokens can produce 2 ** n frequent itemsets, level-wise mining is used instead if any
    blocked row has more than ``basket_tokens`` frequent tokens. Both strategies find all rules.
    """
    parsed = _parse_urls(labelled_urls.filter(F.col("blocked").isNotNull()), "blocked")
    row_id = F.monotonically_increasing_id().alias("row")
    examples = materialize(parsed.select(row_id, "tokens", "blocked"), "labelled-urls")
    min_support_count = max(min_count, math.ceil(min_support * examples.count()), 1)
    count_exprs = F.count("*").alias("seen"), F.count_if("blocked").alias("support")
    urls = materialize(examples.groupBy("tokens").agg(*count_exprs), "url-counts")
    token_stats = _compute_support_and_confidence(
        urls.withColumn("token", F.explode("tokens")), "token"
    )
    token_stats = materialize(
        token_stats.filter(F.col("support") >= min_support_count), "url-tokens"
    )
    if token_stats.isEmpty():
        return create_literal_df(labelled_urls.sparkSession, [], _RULE_SCHEMA)

    baskets = _build_baskets(examples.filter("blocked"), token_stats, "row")
    if not baskets.filter(F.size("tokens") > basket_tokens).isEmpty():
        return _mine_rules_levelwise(
            urls, token_stats, min_support_count, min_confidence
        )

    candidates = _with_rarest_token(
        _mine_frequent_itemsets(baskets, min_support_count), token_stats
    )
    scored = _compute_support_and_confidence(
        _match_rules(urls, candidates), "needed", "rarest"
    )
    confident = scored.filter(F.col("confidence") >= min_confidence)
    rules = confident.select(
        F.col("needed").alias("tokens"), "rarest", "support", "confidence"
    )
    return _filter_minimal_rules(materialize(rules, "url-rules"))


def _compute_support_and_confidence(urls: DataFrame, *keys: str) -> DataFrame:
    """Compute total rows (``seen``), blocked rows (``support``) and ``confidence`` per group."""
    totals = urls.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("seen", "support")]
    )
    return totals.withColumn("confidence", F.col("support") / F.col("seen"))


def _build_baskets(
    urls: DataFrame, vocabulary: DataFrame, key: str, *passthrough_cols: str
) -> DataFrame:
    """Collect the ``tokens`` in ``vocabulary`` per ``key``, keeping ``passthrough_cols``.

    Keys with no such tokens are omitted.
    """
    exploded = urls.select(key, *passthrough_cols, F.explode("tokens").alias("token"))
    joined = salted_join(exploded, vocabulary.select("token"), ["token"], [key])
    tokens = F.sort_array(F.collect_list("token")).alias("tokens")
    return materialize(
        joined.groupBy(key, *passthrough_cols).agg(tokens).drop(key), "url-baskets"
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return the sets of ``tokens`` that occur in at least ``min_support_count`` baskets."""
    # FP-growth rounds minSupport * row count up, so subtract 0.5 to get the exact threshold.
    fp_growth = FPGrowth(
        itemsCol="tokens", minSupport=(min_support_count - 0.5) / baskets.count()
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("tokens")
    )


def _with_rarest_token(itemsets: DataFrame, token_stats: DataFrame) -> DataFrame:
    """Add a ``rarest`` column with the least frequent token of each itemset."""
    exploded = itemsets.withColumn("token", F.explode("tokens"))
    frequencies = token_stats.select("token", F.struct("seen", "token").alias("rarity"))
    rarest = F.min_by("token", "rarity").alias("rarest")
    return exploded.join(frequencies, "token").groupBy(*itemsets.columns).agg(rarest)


def _mine_rules_levelwise(
    urls: DataFrame,
    token_stats: DataFrame,
    min_support_count: int,
    min_confidence: float,
) -> DataFrame:
    """Mine all minimal rules by extending itemsets with one token per level.

    Every token in a minimal rule excludes an allowed row that the other tokens match; otherwise
    the rule would be at least as confident without it. The same holds for each of its subsets, so
    only itemsets with this property are extended, and only while they still match an allowed row.
    """
    urls = materialize(
        urls.withColumn("url", F.monotonically_increasing_id()), "numbered-urls"
    )
    token_groups = _group_equivalent_tokens(urls, token_stats)
    canonical_tokens = token_stats.join(token_groups, "token", "left_semi")
    allowed_count = F.col("seen") - F.col("support")
    is_confident = F.col("confidence") >= min_confidence
    baskets = _build_baskets(
        urls, canonical_tokens.filter(allowed_count > 0), "url", "seen", "support"
    )
    baskets = materialize(
        _compute_support_and_confidence(baskets, "tokens").drop("confidence"),
        "distinct-baskets",
    )

    itemsets = canonical_tokens.withColumn("tokens", F.array("token")).drop("token")
    rules_by_level = [itemsets.filter(is_confident)]
    while not (frontier := itemsets.filter(allowed_count > 0)).isEmpty():
        matches = _match_rules(
            baskets, _with_rarest_token(frontier.select("tokens"), token_stats)
        )
        suffix_tokens = F.filter(
            "tokens", lambda token: token > F.element_at("needed", -1)
        )
        candidates = matches.withColumn("token", F.explode(suffix_tokens))
        candidates = candidates.withColumn(
            "tokens", F.array_append("needed", F.col("token"))
        )
        frequent = _compute_support_and_confidence(candidates, "tokens").filter(
            F.col("support") >= min_support_count
        )

        subsets = frontier.select("tokens", allowed_count, is_confident).toDF(
            "rest", "let_in", "is_rule"
        )
        with_subsets = frequent.withColumn(
            "rest", F.explode(_leave_one_out_subsets())
        ).join(subsets, "rest")
        more_selective = with_subsets.filter(allowed_count < F.col("let_in")).groupBy(
            *frequent.columns
        )
        itemsets = more_selective.agg(
            F.count("*").alias("n_rests"), F.max("is_rule").alias("is_redundant")
        )
        itemsets = materialize(
            itemsets.filter(F.col("n_rests") == F.size("tokens")), "url-sets"
        )
        rules_by_level.append(itemsets.filter(is_confident & ~F.col("is_redundant")))

    rules = reduce(
        DataFrame.union,
        [df.select("tokens", "support", "confidence") for df in rules_by_level],
    )
    rules = _with_rarest_token(
        _expand_equivalent_tokens(rules, token_groups), token_stats
    )
    return materialize(
        rules.select("tokens", "rarest", "support", "confidence"), "url-rules"
    )


def _group_equivalent_tokens(urls: DataFrame, token_stats: DataFrame) -> DataFrame:
    """Group frequent tokens that occur in exactly the same URLs.

    ``twins`` lists each group's tokens, and ``token`` is the smallest of them. URL sets are
    compared by their size and a 128-bit hash.
    """
    exploded = urls.select("url", F.explode("tokens").alias("token"))
    frequent = salted_join(exploded, token_stats.select("token"), ["token"], ["url"])
    digest = F.array(
        F.count("*"), *[F.bit_xor(F.xxhash64(F.lit(seed), "url")) for seed in (0, 1)]
    )
    by_digest = frequent.groupBy("token").agg(digest.alias("digest")).groupBy("digest")
    token_groups = by_digest.agg(
        F.min("token").alias("token"), F.collect_list("token").alias("twins")
    )
    return materialize(token_groups.drop("digest"), "url-twins")


def _expand_equivalent_tokens(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into one row per combination of equivalent tokens."""

    def extend_prefixes(prefixes: Column, group: Column) -> Column:
        return F.flatten(
            F.transform(
                prefixes,
                lambda prefix: F.transform(group, lambda t: F.array_append(prefix, t)),
            )
        )

    exploded = rules.withColumn("token", F.explode("tokens")).join(
        token_groups, "token"
    )
    grouped = exploded.groupBy(*rules.columns).agg(
        F.collect_list("twins").alias("groups")
    )
    combinations = F.aggregate(
        "groups", F.array(F.array()).cast("array<array<string>>"), extend_prefixes
    )
    expanded = grouped.withColumn("tokens", F.explode(combinations)).drop("groups")
    return expanded.withColumn("tokens", F.sort_array("tokens"))


def _leave_one_out_subsets() -> Column:
    """Return every subset of ``tokens`` that omits exactly one token."""
    return F.transform("tokens", lambda token: F.array_remove("tokens", token))


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that still qualify as a rule with one of their tokens removed."""
    subsets = rules.select("tokens", F.explode(_leave_one_out_subsets()).alias("rest"))
    redundant = subsets.join(
        rules.select(F.col("tokens").alias("rest")), "rest", "left_semi"
    )
    return rules.join(redundant, "tokens", "left_anti")


def _parse_urls(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse URLs into ``host``, ``path`` and ``tokens`` (reversed host words, then path words)."""
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )

    def tokenize(col_name: str) -> Column:
        words = F.regexp_extract_all(lower_ascii(F.col(col_name)), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{col_name}:"), word))

    parsed = df.select(
        *passthrough_cols, lower_ascii(host).alias("host"), path.alias("path")
    )
    tokens = F.concat(F.reverse(tokenize("host")), tokenize("path"))
    return parsed.withColumn("tokens", F.array_distinct(tokens))


def _matches_entry(entry: UrlListEntry) -> Column:
    host_matches = (F.col("host") == entry.host) | F.col("host").endswith(
        f".{entry.host}"
    )
    return host_matches & F.col("path").startswith(entry.path)


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to every rule whose ``needed`` tokens it contains.

    Uses an inverted index keyed by each rule's rarest token, which any match must contain.
    """
    index = materialize(rules.withColumnRenamed("tokens", "needed"), "url-index")
    probes = urls.withColumn("rarest", F.explode("tokens"))
    candidates = salted_join(probes, index, ["rarest"], ["tokens"])
    return candidates.filter(F.size(F.array_except("needed", "tokens")) == 0)


def _select_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    rule_name = F.array_join("needed", " ")
    best_rule = F.min_by(rule_name, F.struct(-F.col("confidence"), rule_name))
    return (
        _match_rules(urls, rules).groupBy("tokens").agg(best_rule.alias("learned_rule"))
    )
