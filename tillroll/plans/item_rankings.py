"""Item rankings. Item cardinality grows with sales volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import DATE, FLOOR_SPACE, ITEM, MONEY_TYPE, RANK, STORE, TOTAL
from tillroll.functions.dates import (
    AUTUMN_1999,
    AUTUMN_2000,
    REPORTING_RANGE,
    DateRange,
    week_end,
)
from tillroll.functions.money import zero_if_null
from tillroll.metrics import ITEM_REVENUE, ITEMS
from tillroll.operators.filters import (
    RANGE_NO,
    explode_by_date_range,
    filter_positive_totals,
    filter_complete_rows,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import (
    ranking_order,
    tie_breaker,
    get_top_rows,
    get_top_totals,
    with_rank,
)
from tillroll.operators.running import with_running_sums
from tillroll.operators.stores import get_floor_spaces
from tillroll.operators.totals import sum_sales
from tillroll.sources.tables import read_register, read_sales
from tillroll.sources.workspace import materialize


def top_k_distinct_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    dates: DateRange = REPORTING_RANGE,
) -> DataFrame:
    """Return the k highest distinct item quantities, each with one representative item."""
    return get_top_totals(sum_sales(read_sales(spark, data_dir), ITEMS, dates), ITEM, k)


def top_k_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    dates: DateRange = REPORTING_RANGE,
) -> DataFrame:
    """Return the top k items by quantity, giving tied items separate ranks."""
    return get_top_totals(
        sum_sales(read_sales(spark, data_dir), ITEMS, dates), ITEM, k, "keep"
    )


def collapsed_ties_report(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 100,
    dates: DateRange = REPORTING_RANGE,
) -> DataFrame:
    """List all items at each of the top k ranks, flagging the one shown when ties are collapsed."""
    totals = materialize(
        sum_sales(read_sales(spark, data_dir), ITEMS, dates), "item_totals"
    )
    tie_groups = totals.groupBy(TOTAL).agg(
        F.count("*").alias("tied_items"), tie_breaker(ITEM).alias("winner")
    )
    ranked = totals.join(get_top_rows(tie_groups, [F.desc(TOTAL)], k), TOTAL)
    is_shown = F.col(ITEM) == F.col("winner")
    return ranked.select(ITEM, TOTAL, RANK, "tied_items", is_shown.alias("shown"))


def top_items_per_store(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return each store's top k items by quantity."""
    totals = sum_sales(read_sales(spark, data_dir), ITEMS, within=[STORE])
    return get_top_totals(totals, ITEM, k, "keep", within=[STORE])


def top_items_per_floor_band(
    spark: SparkSession, data_dir: str, *, k: int = 10, band_width: int = 20_000
) -> DataFrame:
    """Return the top k items by quantity per floor space band. Unknown floor space counts as 0."""
    per_store = sum_sales(read_sales(spark, data_dir), ITEMS, within=[STORE])
    floor_spaces = get_floor_spaces(read_register(spark, data_dir))
    floor_space = zero_if_null(FLOOR_SPACE)
    per_band = (
        lookup_join(per_store, floor_spaces, [STORE], "left")
        .groupBy(
            (floor_space - F.pmod(floor_space, F.lit(band_width))).alias("band_start"),
            ITEM,
        )
        .agg(F.sum(TOTAL).alias(TOTAL), F.count("*").alias("selling_stores"))
    )
    return get_top_totals(per_band, ITEM, k, "keep", within=["band_start"])


def rolling_top_items(
    spark: SparkSession, data_dir: str, *, k: int = 10, weeks: int = 4
) -> DataFrame:
    """Return the top k items by quantity over a rolling window of ``weeks`` ending each Sunday."""
    if weeks < 1:
        raise ValueError(f"a window must cover at least one week, got {weeks}")
    sales = read_sales(spark, data_dir).withColumn("sunday", week_end(F.col(DATE)))
    weekly = sum_sales(sales, ITEMS, within=["sunday"])
    # Explode the weekly totals rather than the raw sales into the windows that cover them.
    window_ends = F.array(
        *[F.try_add("sunday", F.lit(7 * week_offset)) for week_offset in range(weeks)]
    )
    windowed = filter_complete_rows(
        weekly.withColumn("window_end", F.explode(window_ends)), "window_end"
    )
    totals = windowed.groupBy("window_end", ITEM).agg(F.sum(TOTAL).alias(TOTAL))
    return get_top_totals(totals, ITEM, k, "keep", within=["window_end"])


def item_rank_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier: DateRange = AUTUMN_1999,
    later: DateRange = AUTUMN_2000,
) -> DataFrame:
    """Return each item's rank by quantity in two seasons, and the change in rank between them."""
    sales = explode_by_date_range(read_sales(spark, data_dir), [earlier, later])
    totals = materialize(sum_sales(sales, ITEMS, within=[RANGE_NO]), "season_totals")
    pivot_columns = [
        F.max(F.when(F.col(RANGE_NO) == range_no, F.col(column))).alias(
            f"{column}_{season}"
        )
        for column in (TOTAL, "rank")
        for range_no, season in enumerate(("before", "after"), start=1)
    ]
    return (
        with_rank(totals, within=[RANGE_NO])
        .groupBy(ITEM)
        .agg(*pivot_columns)
        .withColumn("places_gained", F.col("rank_before") - F.col("rank_after"))
    )


def item_abc_classes(
    spark: SparkSession, data_dir: str, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items by net paid and assign ABC classes by the revenue share of higher-ranked items."""
    totals = filter_positive_totals(
        sum_sales(read_sales(spark, data_dir), ITEM_REVENUE)
    )
    total = F.col(TOTAL)
    revenue = F.col("revenue").cast(MONEY_TYPE)
    ranked = with_running_sums(
        totals,
        ranking_order(ITEM),
        {RANK: F.lit(1), "running": total},
        group_sums={"revenue": total},
    )
    running_total = F.col("running").cast(MONEY_TYPE)
    preceding = (running_total - total) * 100
    abc_class = (
        F.when(preceding < revenue * a_percent, "A")
        .when(preceding < revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        ITEM,
        RANK,
        TOTAL,
        running_total.alias("running_total"),
        abc_class.alias("abc_class"),
    )
