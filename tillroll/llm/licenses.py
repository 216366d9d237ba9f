"""Detect license notices with an exact set-similarity join, using only DataFrame operations.

Each text is split into overlapping *blocks* of words, twice as long as the longest template, so a
notice always fits in one block regardless of line wrapping. A block's tokens are the word bigrams
that start in it. A block *matches* a template if it contains enough of the template's tokens.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008.
Tokens are ordered by ascending corpus frequency. Prefix, length and position filters then prune
most pairs with no false negatives. Tokens outside the template vocabulary can't contribute to an
overlap, so they are dropped during the single scan of the texts, and no text is shuffled.

All broadcast data is derived from the templates, so its size is independent of the corpus.
"""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import create_literal_df, lower_ascii, text_or_empty
from tillroll.llm.license_templates import PHRASES, TEMPLATES, Template
from tillroll.sources.workspace import materialize

CONTAINMENT_PERCENT = 80

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Sequence[Template] = PHRASES,
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``places`` and ``matches`` for each input row.

    Words are runs of digits, lowercased ASCII letters and non-ASCII characters, indexed from 0.
    ``places`` lists the starting ``word`` index and ``label`` of each occurrence of ``phrases``.
    ``matches`` lists the starting ``word`` index, ``label`` and ``containment`` of each block that
    contains at least ``percent`` of a template or phrase. Both arrays are sorted, and are empty
    for null or empty text.

    Long texts are not truncated. Duplicate rows and rows with a null id are processed normally.
    Other columns are ignored, and empty input returns no rows.
    """
    templates = [*templates, *phrases]
    if (
        not templates
        or not all(_extract_bigrams(t.text) for t in templates)
        or not 0 < percent <= 100
    ):
        raise ValueError(
            "give templates of two or more words, and a percent from 1 to 100"
        )
    vocabulary = sorted(
        {token for t in templates for token in _extract_bigrams(t.text)}
    )
    stride = max(len(_words(t.text)) for t in templates)

    words = F.array_remove(
        F.split(lower_ascii(text_or_empty()), f"[{_SEPARATORS}]+"), ""
    )
    tokenized = docs.select("doc_id", words.alias("words")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        _places(phrases).alias("places"),
        _match_vocabulary_tokens(vocabulary).alias("tokens"),
    )
    tokenized = materialize(tokenized, "license-tokens")

    tokens = tokenized.select("row", F.inline("tokens"))
    token_ranks = _rank_tokens_by_frequency(tokens, vocabulary)
    matches = _containment_join(
        _build_blocks(tokens.join(F.broadcast(token_ranks), "token"), stride),
        _build_template_sets(docs.sparkSession, templates, token_ranks, percent),
    )
    match = F.struct((F.col("block") * stride).alias("word"), "label", "containment")
    row_matches = matches.groupBy("row").agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
    return tokenized.join(row_matches, "row", "left").select(
        "doc_id", "n_words", "places", F.coalesce("matches", F.array()).alias("matches")
    )


def _words(text: str) -> list[str]:
    return re.findall(f"[^{_SEPARATORS}]+", text.encode().lower().decode())


def _extract_bigrams(text: str) -> set[str]:
    return set(map(" ".join, pairwise(_words(text))))


def _places(phrases: Sequence[Template]) -> Column:
    def find_occurrences(phrase: Template) -> Column:
        terms = _words(phrase.text)

        def match_at(_: Column, index: Column) -> Column:
            conditions = [
                F.get("words", index + i) == word for i, word in enumerate(terms)
            ]
            match = F.struct(
                index.cast("bigint").alias("word"), F.lit(phrase.label).alias("label")
            )
            return F.when(reduce(and_, conditions), match)

        has_terms = F.forall(F.lit(terms), lambda word: F.array_contains("words", word))
        return F.when(
            has_terms, F.array_compact(F.transform("words", match_at))
        ).otherwise(F.array())

    empty_array = F.array().cast("array<struct<word bigint, label string>>")
    return F.sort_array(F.concat(empty_array, *map(find_occurrences, phrases)))


def _match_vocabulary_tokens(vocabulary: Sequence[str]) -> Column:
    """Return the starting ``word`` index and ``token`` of each vocabulary bigram in the text."""
    first_words = sorted({token.split(" ")[0] for token in vocabulary})

    def match_token(word: Column, index: Column) -> Column:
        token = F.concat(word, F.lit(" "), F.get("words", index + 1))
        match = F.struct(index.alias("word"), token.alias("token"))
        return F.when(word.isin(first_words) & token.isin(list(vocabulary)), match)

    return F.array_compact(F.transform("words", match_token))


def _rank_tokens_by_frequency(
    tokens: DataFrame, vocabulary: Sequence[str]
) -> DataFrame:
    """Assign each vocabulary token a ``rank`` by ascending corpus frequency."""
    vocab_df = create_literal_df(
        tokens.sparkSession, [{"token": t} for t in vocabulary], "token string"
    )
    counts = tokens.select("token").union(vocab_df).groupBy("token").count()
    rank = F.row_number().over(Window.orderBy("count", "token"))
    return materialize(counts.select("token", rank.alias("rank")), "token-order")


def _build_blocks(tokens: DataFrame, stride: int) -> DataFrame:
    """Collect the sorted, distinct ``block_ranks`` of each block (at most ``2 * stride``)."""
    block = F.floor(F.col("word") / stride)
    exploded = tokens.withColumn(
        "block", F.explode(F.sequence(F.greatest(block - 1, F.lit(0)), block))
    )
    ranks = F.sort_array(F.collect_set("rank"))
    return exploded.groupBy("row", "block").agg(ranks.alias("block_ranks"))


def _build_template_sets(
    spark: SparkSession,
    templates: Sequence[Template],
    token_ranks: DataFrame,
    percent: int,
) -> DataFrame:
    """Return each template's sorted ``ranks``, ``required`` ranks and the overlap ``needed``."""
    rows = [
        {
            "template": template_id,
            "label": template.label,
            "token": token,
            "is_required": any(
                token in _extract_bigrams(p) for p in template.phrases.split(";")
            ),
        }
        for template_id, template in enumerate(templates)
        for token in sorted(_extract_bigrams(template.text))
    ]
    schema = "template int, label string, token string, is_required boolean"
    tokens = create_literal_df(spark, rows, schema)
    return (
        tokens.join(F.broadcast(token_ranks), "token")
        .groupBy("template", "label")
        .agg(
            F.sort_array(F.collect_list("rank")).alias("ranks"),
            F.collect_list(F.when(F.col("is_required"), F.col("rank"))).alias(
                "required"
            ),
            F.ceil(F.count("*") * percent / 100).cast("int").alias("needed"),
        )
    )


def _containment_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``row``, ``block``, ``label`` and ``containment`` for each match.

    The result may contain duplicates. The rarest token shared by a matching pair is followed by at
    least ``needed - 1`` tokens in both sets. It is therefore in the template's prefix, and the pair
    passes the filters at that token.
    """
    size = F.size("ranks")
    block_size = F.size("block_ranks")
    min_overlap = F.col("needed")
    prefixes = templates.withColumn(
        "rank", F.explode(F.slice("ranks", 1, size - min_overlap + 1))
    )
    probes = blocks.select("*", F.posexplode("block_ranks").alias("position", "rank"))
    length_filter = block_size >= min_overlap
    position_filter = block_size - F.col("position") >= min_overlap
    candidates = probes.join(F.broadcast(prefixes), "rank").filter(
        length_filter & position_filter
    )

    overlap = F.size(F.array_intersect("ranks", "block_ranks"))
    has_required = F.size(F.array_except("required", "block_ranks")) == 0
    verified = candidates.filter((overlap >= min_overlap) & has_required)
    return verified.select(
        "row", "block", "label", (overlap / size).alias("containment")
    )
