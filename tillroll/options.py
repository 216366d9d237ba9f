"""Expose a query's keyword-only parameters as command line options."""

import inspect
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from tillroll.catalog import Query
from tillroll.functions.dates import DateRange
from tillroll.metrics import RANKED_METRICS, Metric
from tillroll.plans.store_rankings import RankingRequest


def date_range(text: str) -> DateRange:
    """Parse a date range such as ``2451392..2451894`` or ``1999-08-01..2000-12-15``."""
    start, end = text.split("..")
    try:
        return DateRange(int(start), int(end))
    except ValueError:
        return DateRange.of_dates(date.fromisoformat(start), date.fromisoformat(end))


def metric(name: str) -> Metric:
    """Look up the store, item or day ranking metric by name."""
    for ranked_metric in RANKED_METRICS:
        if ranked_metric.name == name:
            return ranked_metric
    raise ValueError(f"unknown metric: {name}")


def request(text: str) -> RankingRequest:
    """Parse a ranking request in the format ``K:FIRST..LAST``."""
    k, dates = text.split(":")
    return RankingRequest(int(k), date_range(dates))


_OPTIONS_BY_TYPE = {
    int: {"type": int, "metavar": "N"},
    bool: {"action": BooleanOptionalAction},
    str | None: {},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    DateRange: {"type": date_range, "metavar": "FIRST..LAST"},
    Metric: {
        "type": metric,
        "metavar": "|".join(ranked_metric.name for ranked_metric in RANKED_METRICS),
    },
    Sequence[int]: {"type": int, "nargs": "+", "metavar": "DAY"},
    Sequence[RankingRequest]: {
        "type": request,
        "nargs": "+",
        "metavar": "K:FIRST..LAST",
    },
}
_HELP = {
    "output": "folder for what the query saves; default: a new one in spark.checkpoint.dir",
    "sales": "text files of sales to read in place; default: the export archived in the tables",
    "stores": "text files of stores to read in place; default: the export archived in the tables",
    "interval": "keep running, and look for new files this often, such as '1 minute'",
}


def add_options(parser: ArgumentParser, query: Query) -> None:
    """Add an option to ``parser`` for each keyword-only parameter of ``query``."""
    spec = inspect.getfullargspec(query)
    for name in spec.kwonlyargs:
        default = spec.kwonlydefaults[name]
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help=_HELP.get(name, f"default: {_format_value(default)}"),
            **_OPTIONS_BY_TYPE[spec.annotations[name]],
        )


def get_query_kwargs(args: Namespace, query: Query) -> dict[str, object]:
    """Extract the keyword arguments for ``query`` from the parsed command line."""
    return {
        name: getattr(args, name) for name in inspect.getfullargspec(query).kwonlyargs
    }


def _format_value(value: object) -> str:
    match value:
        case DateRange(start, end):
            return f"{start}..{end}"
        case Metric(name):
            return name
        case RankingRequest(k, dates):
            return f"{k}:{_format_value(dates)}"
        case tuple():
            return " ".join(map(_format_value, value))
    return str(value)
