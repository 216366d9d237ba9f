"""Customer rankings, segmentation and retention. Anonymous sales are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.columns import (
    CUSTOMER,
    DATE,
    MONEY_TYPE,
    NET_PAID,
    RANK,
    STORE,
    TICKET,
    TOTAL,
)
from tillroll.functions.dates import REPORTING_RANGE, DateRange, calendar_date
from tillroll.functions.labels import first_matching_rule
from tillroll.functions.money import money_sum
from tillroll.metrics import CUSTOMERS
from tillroll.operators.filters import filter_by_date_range, filter_complete_rows
from tillroll.operators.joins import lookup_join
from tillroll.operators.percentiles import compute_exact_percentiles
from tillroll.operators.ranking import get_top_totals
from tillroll.operators.totals import sum_sales
from tillroll.sources.tables import read_sales
from tillroll.sources.workspace import materialize

# Maps each RFM score to the column it is computed from.
RFM_COLUMNS = {"recency": "last_day", "frequency": "shopping_days", "spending": TOTAL}
QUINTILES = {"p20": 20, "p40": 40, "p60": 60, "p80": 80}


def top_customers_by_net_paid(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 100,
    dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Return the top k customers by net paid, with their distinct ticket and store counts.

    Tickets and stores are counted in a second scan, for the top k only. Counting them for all
    customers would shuffle nearly every ticket.
    """
    sales = filter_by_date_range(
        filter_complete_rows(read_sales(spark, data_dir), *CUSTOMERS.fields), dates
    )
    top_customers = get_top_totals(sum_sales(sales, CUSTOMERS), CUSTOMER, k, "keep")
    return (
        lookup_join(sales, top_customers, [CUSTOMER])
        .groupBy(RANK, CUSTOMER, TOTAL)
        .agg(
            F.count_distinct(TICKET).alias("tickets"),
            F.count_distinct(STORE).alias("stores"),
        )
    )


def customer_segments(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Segment customers by RFM scores of 1 to 5 to find high-value customers at risk of churn.

    A score is 1 plus the number of quintile boundaries that the value exceeds, so customers with
    equal values get equal scores, which ``ntile`` would not guarantee.
    """
    customers = materialize(
        sum_sales(read_sales(spark, data_dir), CUSTOMERS, dates, within=[DATE])
        .groupBy(CUSTOMER)
        .agg(
            F.max(DATE).alias("last_day"),
            F.count("*").alias("shopping_days"),
            money_sum(TOTAL).alias(TOTAL),
        ),
        "customers",
    )
    measures = [F.col(name).cast(MONEY_TYPE) for name in RFM_COLUMNS.values()]
    unpivoted = customers.select(CUSTOMER, *measures).unpivot(
        CUSTOMER, None, "figure", "value"
    )
    quintiles = compute_exact_percentiles(unpivoted, "value", QUINTILES, ["figure"])
    # Safe to collect: one row for each of the three measures.
    bounds = dict(quintiles.select("figure", F.array(*QUINTILES)).collect())

    def quintile_score(measure: str) -> Column:
        exceeded = [
            (F.col(measure) > bound).cast("int") for bound in bounds.get(measure, [])
        ]
        return sum(exceeded, F.lit(1))

    recency = F.col("recency")
    spending = F.col("spending")
    segment = first_matching_rule(
        {
            "best": F.least(*RFM_COLUMNS) >= 4,
            "lapsing": (recency <= 2) & (spending >= 4),
            "dormant": recency <= 2,
            "new": (recency >= 4) & (F.col("shopping_days") == 1),
            "regular": F.lit(True),
        }
    )
    scores = {name: quintile_score(measure) for name, measure in RFM_COLUMNS.items()}
    return customers.withColumns(scores).withColumn("segment", segment)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    Refunds do not count as purchases. Each partition of both windows has at most one row per
    month, regardless of purchase volume.
    """
    purchases = read_sales(spark, data_dir).filter(F.col(NET_PAID) > 0)
    purchases_with_month = purchases.withColumn(
        "month", F.trunc(calendar_date(F.col(DATE)), "month")
    )
    months_later = F.months_between("month", "cohort").cast("int")
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        sum_sales(purchases_with_month, CUSTOMERS, within=["month"])
        .withColumn("cohort", F.min("month").over(Window.partitionBy(CUSTOMER)))
        .groupBy("cohort", months_later.alias("months_later"))
        .agg(F.count("*").alias("customers"), money_sum(TOTAL).alias(TOTAL))
        .withColumn("retention", F.col("customers") / cohort_size)
    )
