"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on invalid arguments."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from itertools import groupby
from types import ModuleType

from pyspark.sql import SparkSession

from tillroll.catalog import Query, find_queries, get_module_queries
from tillroll.functions.dates import PERIOD_CUTS, DateRange
from tillroll.jobs import (
    FloorSpaceJob,
    TotalsJob,
    floor_space_schema,
    read_totals,
    totals_schema,
)
from tillroll.metrics import DAYS, ITEMS, RANKED_METRICS, STORES, Metric
from tillroll.operators.ranking import get_top_totals
from tillroll.operators.stores import get_largest_stores
from tillroll.options import add_options, get_query_kwargs
from tillroll.plans.ranking_jobs import all_rankings_report
from tillroll.session import build_session
from tillroll.sources import results
from tillroll.streaming.runner import stream_lines
from tillroll.streaming.totals import start_store_totals

log = logging.getLogger(__name__)

_METRICS = {metric.name: metric for metric in RANKED_METRICS}
_ARGUMENTS = {
    "k": {"type": int, "help": "how many places to rank"},
    "start": {"type": int, "help": "first day number of the range"},
    "end": {"type": int, "help": "last day number of the range"},
    "sales": {"help": "file or folder of pipe-delimited sales"},
    "stores": {"help": "file or folder of pipe-delimited stores"},
    "totals": {"help": "folder of saved totals"},
    "data_dir": {"help": "folder of the Parquet tables"},
    "output": {"help": "folder for the results"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    return _execute(_build_parser().parse_args(argv))


def run_query_command(
    program: str, module: ModuleType, argv: Sequence[str] | None = None
) -> int:
    """Run the ``query`` command as a standalone program for the queries in ``module``."""
    parser = argparse.ArgumentParser(prog=program, description=module.__doc__)
    parser.set_defaults(command="query", run=_query)
    _add_query_subparsers(parser, get_module_queries(module))
    return _execute(parser.parse_args(argv))


def _execute(arguments: argparse.Namespace) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    if arguments.command == "list":
        _list_queries()
        return 0
    try:
        arguments.run(build_session(f"tillroll {arguments.command}"), arguments)
    except Exception:
        log.exception("%s failed", arguments.command)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Rank retail sales on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, positional: str, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for argument in positional.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(**defaults)
        return subparser

    def add_totals_command(
        name: str, help_text: str, metric: Metric
    ) -> argparse.ArgumentParser:
        positional = "k start end sales output"
        return add_command(
            name, help_text, positional, run=_rank_totals, metric=metric, cuts=None
        )

    stores_parser = add_totals_command("top-stores", "rank stores by net paid", STORES)
    items_parser = add_totals_command("top-items", "rank items by quantity", ITEMS)
    days_parser = add_totals_command(
        "top-days", "rank days by net paid including tax", DAYS
    )
    floor_space_parser = add_command(
        "top-floor-space",
        "rank trading stores by floor space, then net paid",
        "k start end sales stores output",
        run=_rank_floor_space,
        metric=STORES,
    )
    rerank_parser = add_command(
        "rerank", "rank saved totals with a new k", "k totals output", run=_rerank
    )
    add_command(
        "report", "write all four rankings", "k start end data_dir output", run=_report
    )
    watch_parser = add_command(
        "watch", "keep store totals current as files land", "sales output", run=_watch
    )
    _add_query_subparsers(
        add_command("query", "run a query over the tables", "", run=_query),
        find_queries(),
    )
    add_command("list", "list the queries", "")

    for subparser in (stores_parser, items_parser, days_parser, floor_space_parser):
        subparser.add_argument(
            "--resume", action="store_true", help="reuse the finished stages"
        )
    for subparser in (stores_parser, items_parser, days_parser, rerank_parser):
        subparser.add_argument(
            "--ties",
            choices=("collapse", "keep"),
            default="collapse",
            help="show one of the keys with equal totals (the default), or all",
        )
    for subparser in (stores_parser, days_parser, floor_space_parser):
        subparser.add_argument(
            "--doubles",
            dest="metric",
            action="store_const",
            const=subparser.get_default("metric").as_double(),
            help="sum unrounded amounts in floating point",
        )
    days_parser.add_argument(
        "ignored", nargs="*", help="further arguments have no effect"
    )
    days_parser.add_argument(
        "--by-period",
        dest="cuts",
        metavar="CUT",
        type=int,
        nargs="*",
        help="save the totals in one output per period, with these or the usual cuts",
    )
    rerank_parser.add_argument(
        "--of", required=True, choices=[*_METRICS, "floor-space"]
    )
    watch_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up once and exit"
    )
    return parser


def _add_query_subparsers(
    parser: argparse.ArgumentParser, queries: Mapping[str, Query]
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, query in queries.items():
        subparser = subparsers.add_parser(
            name,
            help=query.__doc__.splitlines()[0].replace("%", "%%"),
            description=inspect.getdoc(query),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", **_ARGUMENTS["data_dir"])
        subparser.add_argument(
            "result", nargs="?", help="save the result here instead of previewing it"
        )
        add_options(subparser, query)
        subparser.set_defaults(query=query)


def _list_queries() -> None:
    for module, queries in groupby(find_queries().values(), inspect.getmodule):
        print(module.__doc__.splitlines()[0])
        for query in queries:
            print(f"  {query.__name__}: {query.__doc__.splitlines()[0]}")
        print()


def _get_date_range(arguments: argparse.Namespace) -> DateRange:
    return DateRange(arguments.start, arguments.end)


def _rank_totals(spark: SparkSession, arguments: argparse.Namespace) -> None:
    cuts = None if arguments.cuts is None else tuple(arguments.cuts) or PERIOD_CUTS
    job = TotalsJob(
        arguments.metric,
        _get_date_range(arguments),
        arguments.sales,
        arguments.ties,
        cuts,
    )
    job.run(spark, arguments.k, arguments.output, resume=arguments.resume)


def _rank_floor_space(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = FloorSpaceJob(
        _get_date_range(arguments), arguments.sales, arguments.stores, arguments.metric
    )
    job.run(spark, arguments.k, arguments.output, resume=arguments.resume)


def _rerank(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if metric := _METRICS.get(arguments.of):
        totals = read_totals(spark, arguments.totals, totals_schema(metric))
        ranking = get_top_totals(totals, metric.key, arguments.k, arguments.ties)
    else:
        totals = read_totals(spark, arguments.totals, floor_space_schema())
        ranking = get_largest_stores(totals, arguments.k)
    results.write_top(ranking, arguments.output)


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    all_rankings_report(
        spark,
        arguments.data_dir,
        k=arguments.k,
        dates=_get_date_range(arguments),
        output=arguments.output,
    )


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lines = stream_lines(spark, arguments.sales)
    start_store_totals(lines, arguments.output, interval=arguments.interval).wait()


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = arguments.query
    result = query(spark, arguments.data_dir, **get_query_kwargs(arguments, query))
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(truncate=False)
