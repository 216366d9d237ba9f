"""Store intermediate results in a shared directory so that they survive executor loss.

The directory is the session's ``spark.checkpoint.dir``. This module never deletes from it, because
a returned DataFrame may still read those files; configure a retention policy to clean it up.
"""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, without creating it."""
    return join_path(
        get_shared_folder(spark), "tillroll", f"{label}-{uuid.uuid4().hex}"
    )


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` by writing it to Parquet and reading it back.

    This truncates the lineage and lets Spark plan later joins from the table's actual size.
    """
    spark = df.sparkSession
    path = new_folder_path(spark, label)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, keeping the partitioning and row order that a table would lose."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()
