"""Stages of parsing the text exports, from raw lines to the sales used in rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import DATE, LINE, NET_PAID, STORE
from tillroll.functions.dates import REPORTING_RANGE, DateRange
from tillroll.functions.fields import fields_empty_from
from tillroll.functions.numbers import number
from tillroll.metrics import RANKED_METRICS, STORES, Metric
from tillroll.operators.filters import DAY, parse_metric_lines, is_complete
from tillroll.operators.stores import sum_by_source, tag_by_source
from tillroll.sources.schemas import (
    RANKED_SALE_SCHEMA,
    SALES_LAYOUT,
    STORE_LAYOUT,
    get_field_index,
)
from tillroll.sources.tables import read_table
from tillroll.sources.text import (
    read_delimited,
    unpack_text_table,
    with_columns_once,
    with_fields,
)


def scan_store_sales(
    spark: SparkSession, data_dir: str, *, sales: str | None = None
) -> DataFrame:
    """Read the sales files as 23 named string columns, without trimming, unquoting or parsing."""
    path = sales or unpack_text_table(spark, data_dir, "store_sales_text")
    return read_delimited(spark, path, SALES_LAYOUT)


def scan_store(
    spark: SparkSession, data_dir: str, *, stores: str | None = None
) -> DataFrame:
    """Read the first eight fields of the store file as named string columns."""
    path = stores or unpack_text_table(spark, data_dir, "store_text")
    return read_delimited(spark, path, STORE_LAYOUT)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sales line into ticket, item, date, store and measure strings, with its line ID."""
    lines = _read_sales_lines(spark, data_dir)
    return with_fields(lines, SALES_LAYOUT, list(RANKED_SALE_SCHEMA)).drop(LINE)


def drop_short_rows(
    spark: SparkSession, data_dir: str, *, metric: Metric = STORES
) -> DataFrame:
    """Drop sales lines that are blank or truncated before the metric's measure field."""
    return _read_sales_lines(spark, data_dir).filter(
        ~fields_empty_from(LINE, get_field_index(metric.measure))
    )


def parse_numbers(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Parse the numeric fields used by the store, item and day rankings into typed columns.

    A measure is null where its ranking skips the line. A malformed number fails this query if and
    only if it would fail one of the three rankings.
    """
    fields = split_fields(spark, data_dir)
    completeness_checks = {
        metric: is_complete(*metric.fields) for metric in RANKED_METRICS
    }
    eligible = fields.filter(F.greatest(*completeness_checks.values()))
    in_range = with_columns_once(eligible, {DAY: number(DATE, "bigint")}).filter(
        dates.holds(F.col(DAY))
    )
    measures = [
        F.when(complete, number(metric.measure, metric.measure_type)).alias(
            metric.measure
        )
        for metric, complete in completeness_checks.items()
    ]
    return in_range.select("line_id", F.col(DAY).alias(DATE), *measures)


def extract_counted_sales(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Return the parsed sales included in the store rankings, with their source line IDs."""
    parsed = parse_metric_lines(_read_sales_lines(spark, data_dir), STORES, dates)
    return parsed.select("line_id", F.col(DAY).alias(DATE), STORE, NET_PAID)


def tagged_union(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Union the valid sales and store lines, keyed by store and tagged with their source."""
    store_lines = read_table(spark, data_dir, "store_text")
    return tag_by_source(_read_sales_lines(spark, data_dir), store_lines, dates)


def aggregate_by_source(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Aggregate the tagged union into net paid and floor space for every store in either export."""
    return sum_by_source(tagged_union(spark, data_dir, dates=dates))


def _read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_sales_text").select("line_id", LINE)
