"""Forecast each store's daily net paid.

A forecast is the chain's expected revenue for the day multiplied by the store's share of it.

- Chain revenue is based on the same weeks of the previous year, scaled by year-over-year growth and
  adjusted for day-of-week seasonality. Without a year of history it falls back to the recent mean.
- A store's share is computed over the last year, or since it opened if that is later. It is
  adjusted by the store's seasonal lift a year ago, which is shrunk toward 1 for small samples, and
  it decays if the store has been inactive for unusually long.

Only the last ``history_days`` affect a forecast: two years by default, and at least one. Older
sales only establish that a store exists.

Days are counted relative to the first forecast day, so the history has negative ``offset``.
"""

import logging
from itertools import accumulate, dropwhile
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import DATE, NET_PAID, SALE_ROWS, STORE, TOTAL
from tillroll.functions.dates import DateRange
from tillroll.functions.money import money_sum, zero_if_null
from tillroll.metrics import STORES
from tillroll.operators.filters import filter_complete_rows
from tillroll.sources.tables import read_sales
from tillroll.sources.workspace import materialize

log = logging.getLogger(__name__)

# The first four weeks of the high season of 2000.
HIGH_SEASON_START = DateRange(2451851, 2451878)

# 52 weeks, so that year-over-year comparisons fall on the same weekday.
YEAR_DAYS = 364
HISTORY_DAYS = 2 * YEAR_DAYS
BASELINE_DAYS = 28
SEASON_DAYS = 56
GROWTH_DAYS = 168
# Prior strength: a store's observed seasonal lift gets 50% weight at this many sale rows.
LIFT_PRIOR_ROWS = 100
# Prior odds that a store has closed, before accounting for its inactivity.
CLOSURE_ODDS = 0.01


def forecast_store_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: DateRange = HIGH_SEASON_START,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Forecast each store's daily net paid from earlier sales, alongside actuals and a baseline.

    The baseline is the store's mean over the previous four weeks. Errors are logged for both.
    """
    forecasts = forecast_stores(read_sales(spark, data_dir), dates, history_days)
    forecasts = materialize(forecasts, "forecast")
    for errors in compute_forecast_errors(forecasts).collect():
        log.info("error on the held-out days: %s", errors.asDict())
    return forecasts


def forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: DateRange = HIGH_SEASON_START,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return error metrics for the store forecast and its baseline on held-out days."""
    return compute_forecast_errors(
        forecast_stores(read_sales(spark, data_dir), dates, history_days)
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and bias for the forecast and the baseline."""
    predictions = forecasts.unpivot(
        "actual", ["forecast", "baseline"], "model", "predicted"
    )
    error = F.col("predicted") - F.col("actual")
    return predictions.groupBy("model").agg(
        F.count("*").alias("store_days"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
    )


def forecast_stores(
    sales: DataFrame, dates: DateRange, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Return ``actual``, ``baseline`` and ``forecast`` on ``dates`` for each store with prior sales."""
    horizon = len(dates.days)
    if not 0 < horizon <= YEAR_DAYS:
        raise ValueError(f"a forecast covers 1 to {YEAR_DAYS} days, got {horizon}")
    if history_days < YEAR_DAYS:
        raise ValueError(
            f"a forecast looks back at least {YEAR_DAYS} days, got {history_days}"
        )
    # Clamp all dates before the lookback window to a single offset.
    offset = F.greatest(DATE, F.lit(dates.start - history_days - 1)) - dates.start
    store_days = materialize(
        filter_complete_rows(sales, *STORES.fields)
        .filter(F.col(DATE) <= dates.end)
        .groupBy(STORE, offset.alias("offset"))
        .agg(money_sum(NET_PAID).alias(TOTAL), F.count("*").alias(SALE_ROWS)),
        "store_days",
    )
    history = store_days.filter(F.col("offset") < 0)
    chain_history = _collect_chain_history(history, history_days)

    chain_forecast = F.posexplode(F.lit(_forecast_chain(chain_history, horizon))).alias(
        "offset", "chain_total"
    )
    forecast_days = _estimate_store_shares(history, chain_history).select(
        "*", chain_forecast
    )
    return forecast_days.join(
        store_days.filter(F.col("offset") >= 0), [STORE, "offset"], "left"
    ).select(
        STORE,
        (F.col("offset").cast("bigint") + dates.start).alias(DATE),
        zero_if_null(TOTAL).alias("actual"),
        "baseline",
        (F.col("share") * F.col("chain_total")).alias("forecast"),
    )


def _collect_chain_history(history: DataFrame, history_days: int) -> list[float]:
    """Collect daily chain revenue for the last ``history_days`` into a list indexable by offset."""
    recent = history.filter(F.col("offset") >= -history_days)
    totals = dict(recent.groupBy("offset").agg(F.sum(TOTAL)).collect())
    return [
        max(float(totals.get(offset, 0)), 0.0) for offset in range(-history_days, 0)
    ]


def _forecast_chain(chain_history: list[float], horizon: int) -> list[float]:
    """Forecast chain revenue for each day of the horizon."""
    observed = list(dropwhile(lambda total: total == 0, chain_history))
    if not observed:
        return [0.0] * horizon
    growth_days = min(GROWTH_DAYS, len(observed) - YEAR_DAYS)
    prior_year_total = (
        sum(observed[-YEAR_DAYS - growth_days : -YEAR_DAYS])
        if growth_days >= BASELINE_DAYS
        else 0
    )
    if prior_year_total:
        level = (
            fmean(observed[-YEAR_DAYS:][:horizon])
            * sum(observed[-growth_days:])
            / prior_year_total
        )
    else:
        level = fmean(observed[-BASELINE_DAYS:])

    full_weeks = observed[len(observed) % 7 :]
    if not any(full_weeks):
        return [level] * horizon
    return [
        level * fmean(full_weeks[day % 7 :: 7]) / fmean(full_weeks)
        for day in range(horizon)
    ]


def _estimate_store_shares(history: DataFrame, chain_history: list[float]) -> DataFrame:
    """Estimate each store's ``share`` of chain revenue and compute its ``baseline``."""
    offset = F.col("offset")

    def sum_over_days(column: str, start_offset: int, num_days: int) -> Column:
        in_range = offset.between(start_offset, start_offset + num_days - 1)
        return zero_if_null(F.sum(F.when(in_range, F.col(column)))).cast("double")

    stores = history.groupBy(STORE).agg(
        (sum_over_days(TOTAL, -BASELINE_DAYS, BASELINE_DAYS) / BASELINE_DAYS).alias(
            "baseline"
        ),
        sum_over_days(TOTAL, -YEAR_DAYS, YEAR_DAYS).alias("year_total"),
        sum_over_days(SALE_ROWS, -YEAR_DAYS, YEAR_DAYS).alias("year_rows"),
        sum_over_days(TOTAL, -YEAR_DAYS, SEASON_DAYS).alias("season_total"),
        F.min(F.when(offset >= -len(chain_history), offset)).alias("first"),
        F.max(offset).alias("last"),
        F.count_if(offset >= -len(chain_history)).alias("trading_days"),
    )

    span = F.col("last") - F.col("first")
    mean_gap = F.coalesce(
        F.try_divide(span, F.col("trading_days") - 1), F.lit(len(chain_history))
    )
    # Assume a store had been open for one mean gap between trading days before its first sale.
    days_before_opening = F.greatest(
        F.ceil(F.col("first") + 1 - mean_gap) + YEAR_DAYS, F.lit(0)
    ).cast("int")
    chain_cumsum = list(accumulate(chain_history[-YEAR_DAYS:], initial=0.0))
    pre_opening_total = F.get(F.lit(chain_cumsum), days_before_opening)

    share = F.try_divide("year_total", chain_cumsum[YEAR_DAYS] - pre_opening_total)
    expected_in_season = share * F.greatest(
        chain_cumsum[SEASON_DAYS] - pre_opening_total, F.lit(0.0)
    )
    prior = LIFT_PRIOR_ROWS * F.try_divide("year_total", "year_rows")
    lift = F.greatest(
        F.try_divide(F.col("season_total") + prior, expected_in_season + prior),
        F.lit(0.0),
    )
    open_probability = 1 / (1 + CLOSURE_ODDS * F.exp((-1 - F.col("last")) / mean_gap))
    return stores.select(
        STORE, "baseline", zero_if_null(share * lift * open_probability).alias("share")
    )
