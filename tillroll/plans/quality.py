"""Data quality audits for the rankings. The audits never fail on bad data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.columns import (
    DATE,
    FLOOR_SPACE,
    ITEM,
    LINE,
    NET_PAID,
    NET_PAID_INC_TAX,
    STORE_DIM_KEY,
    SALE_ROWS,
    STORE,
    TOTAL,
)
from tillroll.functions.dates import REPORTING_RANGE, DateRange
from tillroll.functions.fields import split_line
from tillroll.functions.identity import FINGERPRINT_COLUMNS, fingerprint
from tillroll.functions.labels import first_matching_rule
from tillroll.functions.money import money_sum, money_sum_or_zero, zero_if_null
from tillroll.functions.numbers import try_parse_number
from tillroll.metrics import DAYS, RANKED_METRICS, STORES
from tillroll.operators.filters import is_complete, filter_complete_rows
from tillroll.operators.stores import get_floor_spaces, extract_store_fields
from tillroll.operators.validation import OUTCOMES, classify_lines
from tillroll.sources.schemas import SALES_LAYOUT, get_field_index
from tillroll.sources.tables import read_register, read_sales, read_table


def line_outcome_audit(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Count the uploaded lines that each ranking would skip, include or fail on, as a dry run."""
    uploads = read_table(spark, data_dir, "store_sales_uploads")
    counts = [
        F.struct(
            F.lit(metric.name).alias("job"),
            F.lit(outcome).alias("outcome"),
            F.count_if(F.col(metric.name) == outcome).alias("line_count"),
        )
        for metric in RANKED_METRICS
        for outcome in OUTCOMES
    ]
    summary = classify_lines(uploads, RANKED_METRICS, dates).agg(
        F.array(*counts).alias("counts")
    )
    return summary.select(F.inline("counts"))


def profile_sales_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and maximum length of each sales export field."""
    num_fields = len(SALES_LAYOUT)
    text = F.col("text")
    line_count = F.col("line_count")
    field_stats = (
        _count_field_values(spark, data_dir, list(range(num_fields)))
        .groupBy("field_no")
        .agg(
            F.sum(F.when(text.isNull(), line_count)).alias("absent_lines"),
            F.sum(F.when(text == "", line_count)).alias("empty_lines"),
            F.sum(F.when(text != "", line_count)).alias("filled_lines"),
            F.count_if(text != "").alias("distinct_values"),
            F.max(F.length(text)).alias("max_length"),
        )
    )
    all_fields = spark.range(num_fields, numPartitions=1).select(
        F.col("id").cast("int")
    )
    return all_fields.toDF("field_no").join(field_stats, "field_no", "left").fillna(0)


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date, item and store keys whose inconsistent formats (e.g. 7 and 07) split a total."""
    value_counts = _count_field_values(
        spark, data_dir, [get_field_index(key) for key in (DATE, ITEM, STORE)]
    )
    keys = filter_complete_rows(
        value_counts.withColumn("key_value", try_parse_number(F.col("text"), "bigint")),
        "key_value",
    )
    variant_count = F.count("*").over(Window.partitionBy("field_no", "key_value"))
    return (
        keys.withColumn("spellings", variant_count)
        .filter(F.col("spellings") > 1)
        .select("field_no", F.col("text").alias("spelling"), "key_value", "line_count")
    )


def store_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each store key a status: unlisted, no_floor_space, conflict, idle or ok."""
    sales_stats = (
        filter_complete_rows(read_sales(spark, data_dir), STORE)
        .groupBy(STORE)
        .agg(F.count("*").alias(SALE_ROWS), money_sum(NET_PAID).alias(TOTAL))
    )
    register_stats = (
        filter_complete_rows(read_register(spark, data_dir), STORE_DIM_KEY)
        .groupBy(F.col(STORE_DIM_KEY).alias(STORE))
        .agg(
            F.count("*").alias("store_rows"),
            F.min(FLOOR_SPACE).alias("smallest"),
            F.max(FLOOR_SPACE).alias("largest"),
        )
    )
    status = first_matching_rule(
        {
            "unlisted": F.col("store_rows").isNull(),
            "no_floor_space": F.col("largest").isNull(),
            "conflict": F.col("smallest") != F.col("largest"),
            "idle": F.col(SALE_ROWS).isNull(),
            "ok": F.lit(True),
        }
    )
    measures = [
        zero_if_null(name).alias(name) for name in (SALE_ROWS, "store_rows", TOTAL)
    ]
    return sales_stats.join(register_stats, STORE, "full").select(
        STORE, *measures, status.alias("status")
    )


def register_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find floor space mismatches that make the store register and export rank differently.

    Join keys are compared as strings, as in the floor space job. Floor space is null if a store
    has only missing or malformed values.
    """
    registered = get_floor_spaces(read_register(spark, data_dir)).select(
        F.col(STORE).cast("string"), F.col(FLOOR_SPACE).alias("in_register")
    )
    exported = (
        extract_store_fields(read_table(spark, data_dir, "store_text"))
        .groupBy(F.col(STORE_DIM_KEY).alias(STORE))
        .agg(F.max(try_parse_number(F.col(FLOOR_SPACE), "bigint")).alias("in_export"))
    )
    is_match = F.col("in_register").eqNullSafe(F.col("in_export"))
    return registered.join(exported, STORE, "full").filter(~is_match)


def repeated_sales_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's row count and net paid before and after deduplication."""
    distinct_sales = (
        filter_complete_rows(read_sales(spark, data_dir), STORE, NET_PAID)
        .withColumns(fingerprint(SALES_LAYOUT))
        .groupBy(STORE, NET_PAID, *FINGERPRINT_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    copies = F.col("copies").cast("decimal(19,0)")
    return distinct_sales.groupBy(STORE).agg(
        F.sum("copies").alias(SALE_ROWS),
        money_sum(copies * F.col(NET_PAID)).alias(TOTAL),
        F.count("*").alias("distinct_sales"),
        money_sum(NET_PAID).alias("distinct_total"),
    )


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile store and day job totals, which differ by tax and by sales only one job counts."""
    in_store_job = is_complete(*STORES.fields)
    in_day_job = is_complete(*DAYS.fields)
    net_paid = F.col(NET_PAID)
    with_tax = F.col(NET_PAID_INC_TAX)
    amounts = {
        "store_job_total": F.when(in_store_job, net_paid),
        "day_job_total": F.when(in_day_job, with_tax),
        "tax": F.when(in_store_job & in_day_job, with_tax - net_paid),
        "only_day_job": F.when(~in_store_job, with_tax),
        "only_store_job": F.when(~in_day_job, net_paid),
    }
    return (
        read_sales(spark, data_dir)
        .filter(in_store_job | in_day_job)
        .groupBy(DATE)
        .agg(
            *[money_sum_or_zero(amount).alias(name) for name, amount in amounts.items()]
        )
    )


def _count_field_values(
    spark: SparkSession, data_dir: str, positions: list[int]
) -> DataFrame:
    """Count lines per field and ``text`` value. ``text`` is null if a line has too few fields."""
    lines = read_table(spark, data_dir, "store_sales_text")
    fields = [
        F.struct(
            F.lit(position).alias("field_no"), F.get("parts", position).alias("text")
        )
        for position in positions
    ]
    return (
        lines.select(split_line(LINE, max(positions) + 1).alias("parts"))
        .select(F.inline(F.array(*fields)))
        .groupBy("field_no", "text")
        .agg(F.count("*").alias("line_count"))
    )
