"""Sales version history (SCD Type 2), for auditing rankings computed before a correction."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import RECEIVED_AT, SALE_KEY, SALE_VALUES
from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.operators.changes import CHANGE_ID, DELETED, filter_valid_changes
from tillroll.operators.filters import is_complete
from tillroll.operators.joins import lookup_join
from tillroll.operators.running import with_preceding_maxima
from tillroll.sources.arrivals import apply_new_files
from tillroll.sources.saved_table import SavedTable
from tillroll.sources.schemas import RANKED_SALE_SCHEMA
from tillroll.sources.tables import read_table
from tillroll.sources.workspace import materialize, new_folder_path

VERSION_SCHEMA = {
    **dict.fromkeys((*SALE_KEY, CHANGE_ID), "bigint"),
    "valid_from": "timestamp_ntz",
    "ended_by": "bigint",
    "valid_to": "timestamp_ntz",
    **{name: RANKED_SALE_SCHEMA[name] for name in SALE_VALUES},
}
# ``origin`` is the change id as a string, or empty for original rows so that it is never null.
_STORED_VERSION_SCHEMA = {**VERSION_SCHEMA, DELETED: "boolean", "origin": "string"}


class SalesHistory:
    """Version history of all sales, stored under ``path``. Updates write only changed versions.

    Deletes are stored as tombstones, so they can close the version of a late-arriving older change.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = SavedTable(
            spark, path, _STORED_VERSION_SCHEMA, key=[*SALE_KEY, "origin"]
        )

    def add(self, sales: DataFrame, batch_id: str) -> None:
        """Idempotently append a batch as original versions, closing any with a stored change."""
        initial_cols = {
            "valid_from": F.col(RECEIVED_AT),
            DELETED: F.lit(False),
            "origin": F.lit(""),
        }
        null_cols = dict.fromkeys((CHANGE_ID, "ended_by", "valid_to"), F.lit(None))
        versions = sales.withColumns(initial_cols | null_cols).select(
            *_STORED_VERSION_SCHEMA
        )
        if not self.table.is_new():
            keyed_versions = _with_first_change(
                versions.filter(is_complete(*SALE_KEY)), self.table.read()
            )
            versions = _close_versions(keyed_versions).union(
                versions.filter(~is_complete(*SALE_KEY))
            )
        self.table.append(versions, batch=batch_id)

    def merge(self, changes: DataFrame) -> None:
        """Merge a change log that may contain already applied or out-of-order changes."""
        version_cols = {
            "valid_from": F.col("changed_at"),
            "origin": F.col(CHANGE_ID).cast("string"),
        }
        incoming = materialize(
            filter_valid_changes(changes).distinct().withColumns(version_cols),
            "changes",
        )
        existing = materialize(self.table.read_like(incoming, SALE_KEY), "versions")
        new_versions = incoming.join(existing, self.table.key, "left_anti").withColumn(
            "is_new", F.lit(True)
        )
        affected = materialize(
            existing.unionByName(new_versions, allowMissingColumns=True), "versions"
        )

        change_versions = affected.filter(F.col(CHANGE_ID).isNotNull())
        next_change_cols = {
            "following": F.struct(
                F.bitwise_not(CHANGE_ID), _version_end_struct().alias("end")
            )
        }
        chained = with_preceding_maxima(
            change_versions, [F.desc(CHANGE_ID)], next_change_cols, SALE_KEY
        )
        chained = chained.withColumn("end", F.col("following.end")).drop("following")
        originals = _with_first_change(
            affected.filter(F.isnull(CHANGE_ID)), change_versions
        )
        has_new_end = ~F.col("end.ended_by").eqNullSafe(F.col("ended_by"))
        updates = chained.unionByName(originals).filter(F.col("is_new") | has_new_end)
        if not affected.filter("is_new").isEmpty():
            self.table.upsert(_close_versions(updates))

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Read all versions, or only those valid at ``as_of``."""
        versions = self.table.read().filter(~F.col(DELETED)).select(*VERSION_SCHEMA)
        if as_of is None:
            return versions
        as_of_ts = timestamp_ntz_literal(as_of.isoformat())
        not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
        return versions.filter((F.col("valid_from") <= as_of_ts) & not_expired)


def sales_version_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return a version per loaded sale, insert and update, with its closing change and end time.

    Changes to a sale apply in id order regardless of arrival order; the first closes its original
    rows. A delete only closes a version. Reruns with the same ``output`` are incremental.
    """
    history = SalesHistory(spark, output or new_folder_path(spark, "sales_history"))
    apply_new_files(spark, data_dir, "store_sales", history.table.path, history.add)
    history.merge(read_table(spark, data_dir, "store_sales_changes"))
    return history.read()


def _version_end_struct() -> Column:
    return F.struct(
        F.col(CHANGE_ID).alias("ended_by"), F.col("valid_from").alias("valid_to")
    )


def _with_first_change(originals: DataFrame, versions: DataFrame) -> DataFrame:
    changes_by_sale = versions.filter(F.col(CHANGE_ID).isNotNull()).groupBy(*SALE_KEY)
    return lookup_join(
        originals,
        changes_by_sale.agg(F.min(_version_end_struct()).alias("end")),
        SALE_KEY,
        "left",
    )


def _close_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.drop("ended_by", "valid_to")
        .select("*", "end.*")
        .select(*_STORED_VERSION_SCHEMA)
    )
