"""Ranking jobs that read pipe-delimited text files and write tab-separated results.

A job has two stages. The first scans the sales once and writes the total for every key to the
``out5`` subfolder of its output folder. The second ranks those totals into one file in ``out6``.

Each stage writes to a hidden staging folder that is renamed on completion, so ``out5`` and ``out6``
never contain partial output. A job fails if its output already exists, unless ``resume`` is set. On
resume, it reuses stages completed with the same settings and fails on a stage completed with
different settings. A stage folder without a completion marker is moved to a backup path such as
``out5.unfinished-1``, and the stage is rerun.
"""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillroll.columns import DATE, FLOOR_SPACE, STORE, TOTAL
from tillroll.functions.dates import DateRange
from tillroll.metrics import STORES, Metric
from tillroll.operators.ranking import TieStrategy, get_top_rows, get_top_totals
from tillroll.operators.stores import (
    join_all_stores,
    parse_floor_spaces,
    get_largest_stores,
)
from tillroll.operators.totals import sum_lines
from tillroll.sources import files, results
from tillroll.sources.files import join_path, exists
from tillroll.sources.schemas import Schema
from tillroll.sources.text import read_export

log = logging.getLogger(__name__)

# Subfolders where downstream consumers expect the totals and the ranking.
TOTALS_FOLDER = "out5"
RANKING_FOLDER = "out6"

_COMPLETION_MARKER = "FINISHED"


def totals_schema(metric: Metric) -> Schema:
    """Return the schema of a metric's saved totals and ranking file."""
    return {metric.key: "string", TOTAL: metric.total_type}


def floor_space_schema(metric: Metric = STORES) -> Schema:
    """Return the schema of the floor space job's saved totals and ranking file."""
    return {**totals_schema(metric), FLOOR_SPACE: "bigint"}


def read_totals(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read saved totals, raising ``FileNotFoundError`` if there is no completion marker."""
    if not any(files.list_names(spark, path, f"_{{SUCCESS,{_COMPLETION_MARKER}-*}}")):
        raise FileNotFoundError(f"no finished totals at {path}")
    return results.read_rows(spark, path, schema).select(*schema)


def read_ranking(spark: SparkSession, path: str, schema: Schema, k: int) -> DataFrame:
    """Read the first ``k`` rows of a ranking file, with their line numbers as ``place``."""
    lines_df = get_top_rows(
        results.read_ordered_lines(spark, path), results.FILE_ORDER, k
    )
    return results.parse_rows(lines_df.drop(*results.FILE_ORDER), schema)


class RankingJob(ABC):
    """Base class for two-stage jobs that aggregate totals and then rank them."""

    @property
    @abstractmethod
    def schema(self) -> Schema:
        """The schema of the saved totals and the ranking file."""

    @abstractmethod
    def write_totals(self, spark: SparkSession, path: str) -> None:
        """Read the inputs and write all totals to ``path``."""

    @abstractmethod
    def top(self, totals_df: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` saved totals, with their rank as ``place``."""

    def run(
        self, spark: SparkSession, k: int, output_dir: str, *, resume: bool = False
    ) -> DataFrame:
        """Run both stages and return the ranking read back from the output."""
        ranking_dir = join_path(output_dir, RANKING_FOLDER)
        if not resume:
            _raise_if_exists(spark, ranking_dir)
        totals_path = self.save_totals(spark, output_dir, resume=resume)

        def write_ranking(path: str) -> None:
            results.write_top(
                self.top(read_totals(spark, totals_path, self.schema), k), path
            )

        ranking_path = _run_stage(spark, ranking_dir, (self, k), write_ranking, resume)
        return read_ranking(spark, ranking_path, self.schema, k)

    def save_totals(
        self, spark: SparkSession, output_dir: str, *, resume: bool = False
    ) -> str:
        """Run only the first stage and return the path of the totals folder."""
        write_fn = partial(self.write_totals, spark)
        return _run_stage(
            spark, join_path(output_dir, TOTALS_FOLDER), self, write_fn, resume
        )


@dataclass(frozen=True)
class TotalsJob(RankingJob):
    """Rank the keys of a metric by their total in a date range.

    With ``period_cuts``, daily totals are saved in one output per period.
    """

    metric: Metric
    dates: DateRange
    sales_path: str
    ties: TieStrategy = "collapse"
    period_cuts: Sequence[int] | None = None

    def __post_init__(self) -> None:
        if self.period_cuts is not None and self.metric.key != DATE:
            raise ValueError("only daily totals can be split by period")

    @property
    def schema(self) -> Schema:
        return totals_schema(self.metric)

    def write_totals(self, spark: SparkSession, path: str) -> None:
        totals_df = sum_lines(
            read_export(spark, self.sales_path), self.metric, self.dates
        )
        if self.period_cuts is None:
            results.write_rows(totals_df, path)
        else:
            results.write_by_period(totals_df, path, self.period_cuts)

    def top(self, totals_df: DataFrame, k: int) -> DataFrame:
        return get_top_totals(totals_df, self.metric.key, k, self.ties)


@dataclass(frozen=True)
class FloorSpaceJob(RankingJob):
    """Rank the stores with sales in a date range by floor space, then by their total.

    The saved totals include every store in either input, with 0 for a missing total or floor space.
    """

    dates: DateRange
    sales_path: str
    store_path: str
    metric: Metric = STORES

    def __post_init__(self) -> None:
        if self.metric.key != STORE:
            raise ValueError("floor space can only be joined to totals per store")

    @property
    def schema(self) -> Schema:
        return floor_space_schema(self.metric)

    def write_totals(self, spark: SparkSession, path: str) -> None:
        totals_df = sum_lines(
            read_export(spark, self.sales_path), self.metric, self.dates
        )
        floor_spaces_df = parse_floor_spaces(read_export(spark, self.store_path))
        results.write_rows(join_all_stores(totals_df, floor_spaces_df), path)

    def top(self, totals_df: DataFrame, k: int) -> DataFrame:
        return get_largest_stores(totals_df, k)


def _run_stage(
    spark: SparkSession,
    target_dir: str,
    settings: object,
    write_fn: Callable[[str], None],
    resume: bool,
) -> str:
    """Run a stage unless its output can be reused, and return its output folder."""
    marker = files.marker_name(_COMPLETION_MARKER, settings)
    if not resume:
        _raise_if_exists(spark, target_dir)
    elif exists(spark, join_path(target_dir, marker)):
        log.info("reusing %s", target_dir)
        return target_dir
    elif any(files.list_names(spark, target_dir, f"_{_COMPLETION_MARKER}-*")):
        raise FileExistsError(f"{target_dir} was finished with other settings")
    elif exists(spark, target_dir):
        candidate_paths = (f"{target_dir}.unfinished-{suffix}" for suffix in count(1))
        backup_dir = next(path for path in candidate_paths if not exists(spark, path))
        files.rename(spark, target_dir, backup_dir)
        log.warning("%s was not finished and is kept as %s", target_dir, backup_dir)

    parent_dir, _, name = target_dir.rpartition("/")
    staging_dir = join_path(parent_dir, f"_{name}-{uuid.uuid4().hex[:12]}")
    write_fn(staging_dir)
    files.create_empty_file(spark, join_path(staging_dir, marker))
    if not files.publish(spark, staging_dir, target_dir):
        raise FileExistsError(f"another job has written {target_dir} meanwhile")
    log.info("wrote %s", target_dir)
    return target_dir


def _raise_if_exists(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")
