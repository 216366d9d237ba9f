"""Retail sales rankings and supporting data pipelines, built on PySpark."""

from tillroll.functions.dates import PERIOD_CUTS, REPORTING_RANGE, DateRange
from tillroll.metrics import DAYS, ITEMS, STORES, Metric

__all__ = [
    "DAYS",
    "ITEMS",
    "PERIOD_CUTS",
    "REPORTING_RANGE",
    "STORES",
    "DateRange",
    "Metric",
]
