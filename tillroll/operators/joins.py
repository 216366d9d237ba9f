"""Helpers for joining a large DataFrame to one whose size is only known at runtime."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.workspace import materialize

# Maximum number of 64-bit words in a Bloom filter, one per row: a hash table of about 50 MB.
# The false positive rate is 0.02% for 1 million keys, 1% for 5 million and 25% for 20 million.
FILTER_WORDS = 1 << 20

# Maximum number of keys to salt, so any key beyond this limit holds at most 0.1% of the rows.
HOT_KEYS = 1_000
ROWS_PER_SALT_BUCKET = 500_000
_SAMPLES_PER_SALT_BUCKET = 50


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row per key.

    The lookup is materialized first, for two reasons. Spark then knows its size and broadcasts it
    only if it is small, avoiding an unnecessary shuffle of ``rows``. If it is large, adaptive query
    execution splits skewed partitions, which it cannot do when one side of the join comes directly
    from an aggregation on the same keys.

    Setting ``spread_by`` uses :func:`salted_join`, which costs an extra key scan of ``rows``.
    With ``may_broadcast=False`` both sides are shuffled, however small, and stay on the executors.
    """
    lookup = materialize(lookup, "lookup")
    if not may_broadcast:
        lookup = lookup.hint("merge")
    if spread_by:
        return salted_join(rows, lookup, keys, spread_by, how)
    return rows.join(lookup, list(keys), how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    *,
    slice_rows: int = ROWS_PER_SALT_BUCKET,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to about ``slice_rows`` per bucket.

    Rows with a hot key are assigned to salt buckets by hashing their ``spread_by`` columns, and the
    matching ``lookup`` rows are replicated to every bucket. Hot keys are detected from a sample,
    which affects only partitioning. Pass ``counted`` to sample a DataFrame that has the same keys
    as ``rows`` and is cheaper to read. The salt depends only on a row's values, so task retries
    are deterministic.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the lookup's rows")
    # Cast the keys to matching types, since a number's hash depends on its type.
    hashed = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    hot_key_buckets = _slices_of_hot_keys(
        rows if counted is None else counted, hashed, slice_rows
    )
    if not hot_key_buckets:
        return rows.join(lookup, list(keys), how)

    hashes, counts = (
        F.lit(list(values)).cast("array<bigint>")
        for values in (hot_key_buckets, hot_key_buckets.values())
    )
    n_buckets = F.when(
        hashed.isin(*hot_key_buckets), F.map_from_arrays(hashes, counts)[hashed]
    ).otherwise(1)
    salted = rows.withColumn("_slice", F.pmod(F.xxhash64(*spread_by), n_buckets))
    replicated = lookup.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def _slices_of_hot_keys(
    rows: DataFrame, hashed: Column, slice_rows: int
) -> dict[int, int]:
    """Estimate salt bucket counts, by key hash, for the most frequent keys that need several."""
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / slice_rows)
    counts = (
        rows.select(hashed.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    bucket_counts = counts.select(
        "key", F.ceil(F.col("count") / fraction / slice_rows).alias("slices")
    )
    return dict(
        bucket_counts.filter("slices > 1")
        .orderBy(F.desc("slices"))
        .limit(HOT_KEYS)
        .collect()
    )


def anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], *conditions: Column
) -> DataFrame:
    """Return the ``rows`` that have no match in ``others`` on ``keys`` and ``conditions``.

    Conditions refer to the two sides by the aliases ``rows`` and ``others``. Rows with a null key
    never match, so they bypass the join to avoid skewing a few partitions.
    """
    has_null_key = reduce(or_, map(F.isnull, keys))
    key_conditions = [F.col(f"rows.{key}") == F.col(f"others.{key}") for key in keys]
    keyed_rows = rows.filter(~has_null_key).alias("rows")
    unmatched = keyed_rows.join(
        others.alias("others"), [*key_conditions, *conditions], "left_anti"
    )
    return unmatched.union(rows.filter(has_null_key))


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep ``rows`` whose ``keys`` are in ``lookup``, plus false positives, without shuffling them.

    Use before an exact join so that the shuffle size scales with ``lookup`` rather than ``rows``.
    """
    return split_by_bloom_filter(rows, lookup, keys)[0]


def exclude_keys(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Drop ``rows`` whose ``key`` is in ``excluded``, using null-safe equality.

    Only rows that pass a Bloom filter are shuffled.
    """
    excluded = materialize(excluded.select(key).distinct(), "unwanted")
    candidates, unmatched = split_by_bloom_filter(rows, excluded, [key])
    key_condition = F.col(f"rows.{key}").eqNullSafe(F.col(f"unwanted.{key}"))
    return unmatched.union(
        candidates.alias("rows").join(excluded.alias("unwanted"), key_condition, "anti")
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with ``lookup`` on ``keys``.

    Uses a blocked Bloom filter in which each key sets four bits of one word. Only non-zero words
    are broadcast, so the filter is small for few keys and never exceeds ``FILTER_WORDS`` rows.
    """
    # Cast the keys to matching types, since a number's hash depends on its type.
    lookup = lookup.select(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    hashed = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftrightunsigned(hashed, 24), F.lit(FILTER_WORDS))
    bit_positions = [
        F.shiftright(hashed, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == bloom_filter["_word"]) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )
    return tuple(
        rows.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )
