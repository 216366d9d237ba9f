"""Rule-based text quality filtering with short-circuit evaluation.

A text is kept if no rule rejects it, so rule order only affects the cost of filtering. Rules are
profiled on a sample and sorted by rejections per CPU second. Each rule runs only on texts that
passed all earlier rules, and metrics are computed only when needed.

The rules follow Rae et al., "Scaling Language Models", 2021, excluding language-specific ones.
"""

import string
import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.corpus import text_or_empty
from tillroll.llm.tasks import Batches, Columns, map_batches, map_texts, slices

SAMPLE_ROWS = 2_000
WINDOW_WORDS = 5

_WORD_BYTE_MASK = ~arrays.build_byte_mask(arrays.WHITE_SPACE)
_WORD_CHAR_MASK = _WORD_BYTE_MASK & ~arrays.build_byte_mask(range(0x80, 0xC0))
_SYMBOL_MASK = arrays.build_byte_mask(b"#*$%&|<>")
_UPPERCASE_MASK = arrays.build_byte_mask(string.ascii_uppercase.encode())
_LETTER_MASK = arrays.build_byte_mask(
    [*string.ascii_letters.encode(), *range(0xC0, 0x100)]
)


class Measures:
    """Lazily computed quality metrics for each text in a batch.

    Words are delimited by ASCII whitespace.
    """

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._data, self._bounds = arrays.flat_bytes(texts)

    def only(self, mask: np.ndarray) -> "Measures":
        """Return metrics for the texts selected by ``mask``, reusing cached counts."""
        if mask.all():
            return self
        subset = Measures(self._texts.filter(mask))
        cached = {
            name: counts
            for name, counts in vars(self).items()
            if not name.startswith("_")
        }
        vars(subset).update({name: counts[mask] for name, counts in cached.items()})
        return subset

    @cached_property
    def n_words(self) -> np.ndarray:
        """Number of words."""
        starts, _ = arrays.runs(self._in_word, self._bounds)
        return np.diff(np.searchsorted(starts, self._bounds))

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        return self._count_bytes(_WORD_CHAR_MASK)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of symbol characters (``#*$%&|<>``)."""
        return self._count_bytes(_SYMBOL_MASK)

    @cached_property
    def n_letters(self) -> np.ndarray:
        """Number of ASCII letters and non-ASCII characters."""
        return self._count_bytes(_LETTER_MASK)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        """Number of uppercase ASCII letters."""
        return self._count_bytes(_UPPERCASE_MASK)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return self._count_owners(self._lines[0])

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        row_indices, lines = self._lines
        distinct = arrays.sorted_distinct(
            (row_indices << 32) | _dictionary_encode(lines)
        )
        return self.n_lines - self._count_owners(distinct >> 32)

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """Number of words that repeat the preceding word."""
        row_indices, words = self._words
        return self._count_owners(
            row_indices[~(arrays.changes(words) | arrays.changes(row_indices))]
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by repeated 5-grams, including their first occurrences."""
        row_indices, words = self._words
        max_offset = WINDOW_WORDS - 1
        starts = np.flatnonzero(row_indices[:-max_offset] == row_indices[max_offset:])
        groups = row_indices[starts]
        for offset in range(WINDOW_WORDS):
            groups = _dictionary_encode(
                pa.array((groups << 32) | words[starts + offset])
            )
            repeated = np.bincount(groups)[groups] > 1
            starts = starts[repeated]
            groups = groups[repeated]
        covered = np.zeros(len(words), bool)
        covered[starts[:, None] + np.arange(WINDOW_WORDS)] = True
        return self._count_owners(row_indices[covered])

    @cached_property
    def _in_word(self) -> np.ndarray:
        return arrays.translate(self._data, _WORD_BYTE_MASK)

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        words = arrays.split_words(self._data, self._bounds, self._in_word)
        return arrays.get_parent_indices(words.bounds), _dictionary_encode(words.values)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, pa.Array]:
        lines = arrays.split_words(self._data, self._bounds, self._data != ord("\n"))
        non_blank = Measures(lines.values).word_chars > 0
        return arrays.get_parent_indices(lines.bounds)[non_blank], lines.values.filter(
            non_blank
        )

    def _count_bytes(self, byte_mask: np.ndarray) -> np.ndarray:
        return arrays.count_per_row(
            arrays.translate(self._data, byte_mask), self._bounds
        )

    def _count_owners(self, row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(self._texts))


class Rule(NamedTuple):
    """A named predicate that returns a boolean mask of the texts to reject in a batch."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

RULES = (
    Rule("too_short", lambda m: m.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda m: 100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words,
    ),
    Rule("repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    Rule("stuttering", lambda m: 100 * m.n_stutters > 30 * m.n_words),
    Rule("many_symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    Rule("short_words", lambda m: m.word_chars < 2 * m.n_words),
    Rule("long_words", lambda m: m.word_chars > 15 * m.n_words),
    Rule("few_letters", lambda m: 100 * m.n_letters < 40 * m.word_chars),
    Rule("shouting", lambda m: 100 * m.n_capitals > 60 * m.n_letters),
)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Sort rules by rejections per CPU second, highest first.

    Rules are profiled on a random sample of about ``sample_rows`` rows. Those that reject nothing
    in the sample come last, cheapest first. Empty input leaves the order unchanged.
    """

    def profile_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches, "text"):
            stats = [_profile_rule(rule, batch["text"]) for rule in rules]
            rejected, seconds = map(list, zip(*stats))
            yield {
                "rule": list(range(len(rules))),
                "rejected": rejected,
                "seconds": seconds,
            }

    if len(rules) < 2:
        return list(rules)
    texts = docs.select(text_or_empty().alias("text"))
    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
    stats = map_batches(
        sample, profile_batches, "rule int, rejected bigint, seconds double"
    )
    totals = stats.groupBy("rule").agg(F.sum("rejected"), F.sum("seconds")).collect()
    sort_keys = {
        rule: (-rejected / max(cost, 1e-9), cost) for rule, rejected, cost in totals
    }
    return [rules[rule] for rule in sorted(sort_keys, key=sort_keys.get)] or list(rules)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    metric_names: Sequence[str] = (),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns, the requested metrics and ``rejected_by`` for each row.

    Rules apply to the full text. ``rejected_by`` is the name of the first rule that rejects it, or
    null if it passes. All metrics are 0 for null or empty text, and a value exactly at a threshold
    passes. Duplicate rows and rows with a null id are processed normally. No shuffle is required.
    Other columns are ignored, and empty input returns no rows.
    """

    def evaluate_batch(texts: pa.Array) -> Columns:
        measures, remaining_rows = Measures(texts), np.arange(len(texts))
        metric_columns = {name: getattr(measures, name) for name in metric_names}
        rejected_by = np.full(len(texts), None, object)
        for rule in rules:
            rejected = rule.rejects(measures)
            rejected_by[remaining_rows[rejected]] = rule.name
            if rejected.all():
                break
            measures, remaining_rows = (
                measures.only(~rejected),
                remaining_rows[~rejected],
            )
        return {**metric_columns, "rejected_by": rejected_by}

    schema = "".join(f"{name} bigint, " for name in metric_names) + "rejected_by string"
    return map_texts(docs, evaluate_batch, schema, carry)


def _profile_rule(rule: Rule, texts: pa.Array) -> tuple[int, float]:
    start_time = time.thread_time()
    n_rejected = int(rule.rejects(Measures(texts)).sum())
    return n_rejected, time.thread_time() - start_time


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, with one code per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
