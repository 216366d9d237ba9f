"""Small test corpora. All texts in this module are synthetic."""

import random
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df, get_test_data_dir
from tillroll.catalog import Query, load_reference_sql

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "kept spans ids node key row count data start words tokens root n_tokens n_words N_BYTES score "
    "rule host verdict sketch component_id content_digest rejected_by item_id shard _word rows"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "a",
    "It's  two\tspaces ,here;  and\n\n\nthey'll END. ",
    "no\u00a0break \u00a0 x\u2003 y\u3000 z\u0085 w\x1c v\x00 u",
    "ÀÉÎ İstanbul ſ K J\u030c ß ΟΔΟΣ e\u0301 2×, 3÷. é,",
    "日本語 の テキスト。 中文 😀😀 👩‍👩‍👧 ١٢٣ ½",
    "a  <|endoftext|>  b<|endoftext|><|startoftext|> <|ENDOFTEXT|>.",
    "x" * 3000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words. Each seed produces a different text."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.2:
            return rng.choice(["the", "of", "and", "to", "in"])
        syllables = "ba ce di fo gu ha je ki lo mu na pé ri so tü".split()
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        generate_word() + rng.choice(separators) for _ in range(n_words)
    ).strip()


def replace_words(text: str, seed: int, n_replacements: int) -> str:
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition ``df`` and add columns with conflicting names, which operators must tolerate."""
    names = [name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in df.columns]
    return df.repartition(3).withColumns(dict.fromkeys(names, F.lit("extra")))


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, with conflicting columns added."""
    return with_conflicting_columns(
        create_df(spark, {"doc_id": "bigint", "text": "string"}, rows)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, a duplicate row and id, and null ids."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 200_000), generate_text(2, 80)],
            start=-3,
        )
    )
    duplicates = [rows[-1], (2**62, "first"), (2**62, "second")]
    return [*rows, *duplicates, (None, generate_text(3, 40)), (None, None)]


def deduplicate_by_id(rows: Sequence[tuple[int | None, str | None]]) -> dict[int, str]:
    """Keep the lexicographically greatest text per non-null id, as cross-document operators do."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


@cache
def given(table: str, *columns: str, size: str = "sf0.01") -> list[tuple]:
    """Read the selected columns of a pregenerated table as row tuples."""
    arrow_table = pq.read_table(
        Path(get_test_data_dir(size), f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def run_reference_sql(query: Query, data_dir: str) -> list[tuple]:
    """Run the query's reference SQL in DuckDB and return the rows sorted by id."""
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
                table
            )
        return sorted(
            conn.sql(load_reference_sql(query)).fetchall(), key=lambda row: row[0]
        )


def write_corpus(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the four corpus tables. Omitted tables are written empty."""
    for table in ("documents", "pages", "benchmark", "labels"):
        schema = pq.read_schema(Path(get_test_data_dir("sf0.001"), f"{table}.parquet"))
        arrow_table = pa.Table.from_pylist(list(tables.get(table, [])), schema)
        pq.write_table(arrow_table, data_dir / f"{table}.parquet")
    return str(data_dir)
