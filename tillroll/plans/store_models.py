"""Models for comparing stores by floor space, trading days and seasonality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import DATE, FLOOR_SPACE, NET_PAID, PERIOD, STORE, TOTAL
from tillroll.functions.dates import PERIOD_CUTS, REPORTING_RANGE, DateRange, period_of
from tillroll.functions.money import money_sum, money_sum_or_zero, safe_divide
from tillroll.metrics import STORES
from tillroll.operators.clustering import with_clusters
from tillroll.operators.filters import filter_positive_totals
from tillroll.operators.stores import get_floor_spaces, sized_stores
from tillroll.operators.totals import sum_sales
from tillroll.sources.tables import read_register, read_sales
from tillroll.sources.workspace import materialize

# Number of strength fit iterations to run before materializing to truncate the lineage.
_ITERATIONS_PER_PLAN = 4


def fit_revenue_to_floor_space(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Fit net paid as a power law of floor space and compare each store with its prediction."""
    totals = sum_sales(read_sales(spark, data_dir), STORES, dates)
    stores = materialize(
        sized_stores(totals, get_floor_spaces(read_register(spark, data_dir))),
        "sized_stores",
    )
    log_total = F.ln(TOTAL)
    log_size = F.ln(FLOOR_SPACE)
    slope = F.when(F.min(log_size) < F.max(log_size), F.regr_slope(log_total, log_size))
    fit_params = stores.agg(
        slope.otherwise(0.0), F.avg(log_size), F.avg(log_total)
    ).first()
    exponent, mean_log_size, mean_log_total = map(F.lit, fit_params)

    expected_total = F.exp(mean_log_total + exponent * (log_size - mean_log_size))
    return stores.select(
        STORE,
        FLOOR_SPACE,
        TOTAL,
        exponent.alias("exponent"),
        expected_total.alias("expected_total"),
        (F.col(TOTAL) / expected_total).alias("performance"),
    )


def season_adjusted_store_strength(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Estimate each store's strength, adjusted for day effects and normalized to a mean of 1.

    Daily net paid is modelled as a store effect (its strength) times a day effect. The two are
    fitted alternately, using only positive daily store totals.
    """
    daily_totals = sum_sales(read_sales(spark, data_dir), STORES, within=[DATE])
    positive_totals = materialize(filter_positive_totals(daily_totals), "store_days")
    stores = positive_totals.groupBy(STORE).agg(
        F.count("*").alias("trading_days"), money_sum(TOTAL).alias(TOTAL)
    )

    def fit_effects(
        group_key: str, join_key: str, other_effects: DataFrame
    ) -> DataFrame:
        effect = F.sum(F.col(TOTAL).cast("double")) / F.sum("effect")
        return (
            positive_totals.join(other_effects, join_key)
            .groupBy(group_key)
            .agg(effect.alias("effect"))
        )

    strengths = stores.select(STORE, F.lit(1.0).alias("effect"))
    for iteration in range(1, iterations + 1):
        strengths = fit_effects(STORE, DATE, fit_effects(DATE, STORE, strengths))
        if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            strengths = materialize(strengths, "strengths")

    strength = F.col("effect") / strengths.agg(F.avg("effect")).scalar()
    return stores.join(strengths, STORE).select(
        *stores.columns, strength.alias("strength")
    )


def cluster_stores_by_season(
    spark: SparkSession,
    data_dir: str,
    *,
    num_clusters: int = 4,
    cuts: Sequence[int] = PERIOD_CUTS,
) -> DataFrame:
    """Cluster stores by their revenue distribution across sales periods, excluding refunds."""
    positive_sales = read_sales(spark, data_dir).filter(F.col(NET_PAID) > 0)
    period_totals = sum_sales(
        positive_sales.withColumn(PERIOD, period_of(F.col(DATE), cuts)),
        STORES,
        within=[PERIOD],
    )
    shares = {
        f"share_{period}": safe_divide(
            money_sum_or_zero(F.when(F.col(PERIOD) == period, F.col(TOTAL))),
            money_sum(TOTAL),
        )
        for period in range(len(cuts) + 1)
    }
    profiles = period_totals.groupBy(STORE).agg(
        *[share.alias(name) for name, share in shares.items()]
    )
    return with_clusters(profiles, F.array(*shares), num_clusters)
