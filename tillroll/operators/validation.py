"""Sales line validation that flags invalid records instead of failing the job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.columns import (
    AMOUNT_TYPE,
    DATE,
    LINE,
    MEASURES,
    NET_PAID,
    NET_PAID_INC_TAX,
    QUANTITY,
)
from tillroll.functions.dates import DateRange
from tillroll.functions.fields import fields_empty_from
from tillroll.functions.labels import first_matching_rule
from tillroll.functions.numbers import try_parse_number
from tillroll.metrics import Metric
from tillroll.operators.filters import is_complete, filter_complete_rows
from tillroll.sources.schemas import RANKED_SALE_SCHEMA, SALES_LAYOUT, get_field_index
from tillroll.sources.text import with_columns_once, with_fields

REASON = "reason"
OUTCOMES = (
    "short",
    "empty_field",
    "bad_date",
    "out_of_range",
    "bad_measure",
    "counted",
)

_MALFORMED_REASONS = {
    DATE: "bad_date",
    QUANTITY: "bad_quantity",
    NET_PAID: "bad_net_paid",
    NET_PAID_INC_TAX: "bad_net_paid_inc_tax",
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the fields used by the rankings, and a rejection ``reason`` for each invalid line.

    A line is invalid if it has no measure or no date, or if any numeric field is malformed. The
    date and measures are parsed as numbers; ticket, item and store remain strings.
    """
    fields = list(RANKED_SALE_SCHEMA)
    rules = {
        "no_measure": F.coalesce(*MEASURES).isNull(),
        "no_date": F.col(DATE).isNull(),
        **_build_malformed_rules(fields),
    }
    return _apply_validation_rules(_with_parsed_numbers(lines, fields), fields, rules)


def validate_complete_lines(lines: DataFrame, metric: Metric) -> DataFrame:
    """Validate one metric's fields as in :func:`validate_lines`, dropping lines missing any of them."""
    complete_lines = _with_parsed_numbers(lines, metric.fields).filter(
        is_complete(*metric.fields)
    )
    return _apply_validation_rules(
        complete_lines, metric.fields, _build_malformed_rules(metric.fields)
    )


def explode_by_metric(lines: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Explode each line into one row of ``metric``, ``key``, date and ``measure`` per metric.

    Metrics with a missing field are skipped. The key remains a string, and a malformed date or
    measure becomes null.
    """
    metric_structs = [
        F.struct(
            F.when(is_complete(*metric.fields), metric.name).alias("metric"),
            F.col(metric.key).alias("key"),
            _parsed_column(DATE).alias(DATE),
            _parsed_column(metric.measure).cast(AMOUNT_TYPE).alias("measure"),
        )
        for metric in metrics
    ]
    parsed = _with_parsed_numbers(lines, _get_metric_fields(metrics))
    return filter_complete_rows(
        parsed.select(F.inline(F.array(*metric_structs))), "metric"
    )


def classify_lines(
    lines: DataFrame, metrics: Sequence[Metric], dates: DateRange
) -> DataFrame:
    """Classify how each metric's job would handle each line, as one ``OUTCOMES`` column per metric."""

    def build_outcome_column(metric: Metric) -> Column:
        is_truncated = fields_empty_from(LINE, get_field_index(metric.measure))
        conditions = (
            F.col(metric.measure).isNull() & is_truncated,
            ~is_complete(*metric.fields),
            _is_malformed(DATE),
            ~dates.holds(_parsed_column(DATE)),
            _is_malformed(metric.measure),
            F.lit(True),
        )
        return first_matching_rule(dict(zip(OUTCOMES, conditions, strict=True))).alias(
            metric.name
        )

    return _with_parsed_numbers(lines, _get_metric_fields(metrics)).select(
        *map(build_outcome_column, metrics)
    )


def _get_metric_fields(metrics: Sequence[Metric]) -> list[str]:
    return list(dict.fromkeys(field for metric in metrics for field in metric.fields))


def _get_numeric_fields(fields: Sequence[str]) -> list[str]:
    return [field for field in _MALFORMED_REASONS if field in fields]


def _with_parsed_numbers(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    parsed_cols = {
        f"_parsed_{field}": try_parse_number(F.col(field), SALES_LAYOUT[field])
        for field in _get_numeric_fields(fields)
    }
    return with_columns_once(with_fields(lines, SALES_LAYOUT, fields), parsed_cols)


def _parsed_column(field: str) -> Column:
    return F.col(f"_parsed_{field}")


def _is_malformed(field: str) -> Column:
    return F.col(field).isNotNull() & _parsed_column(field).isNull()


def _build_malformed_rules(fields: Sequence[str]) -> dict[str, Column]:
    return {
        _MALFORMED_REASONS[field]: _is_malformed(field)
        for field in _get_numeric_fields(fields)
    }


def _apply_validation_rules(
    parsed: DataFrame, fields: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    parsed_cols = {
        field: _parsed_column(field) for field in _get_numeric_fields(fields)
    }
    validated = parsed.withColumn(REASON, first_matching_rule(rules))
    return validated.withColumns(parsed_cols).drop(*parsed_cols.values())
