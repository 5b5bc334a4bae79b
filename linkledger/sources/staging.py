"""Staged link snapshots: the typed, validated picture of each sync.

Staging replaces the previous staging data and is partitioned by run, so a
daily run reads only its own sync.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkledger import schemas
from linkledger.functions.timefn import to_micros

STAGED = T.StructType(
    [T.StructField("snapshot_at", T.TimestampType(), False), *schemas.SNAPSHOT.fields, T.StructField("run_us", T.LongType())]
)
STAGED_COLUMNS = ["snapshot_at", *schemas.SNAPSHOT_COLUMNS]


def write_staged(snapshots: DataFrame, path: str, keep_others: bool = False) -> None:
    """Replace the staging data with ``snapshots`` (rows carrying ``snapshot_at``), one partition per run.

    With ``keep_others``, runs that ``snapshots`` doesn't hold stay as they are.
    """
    (
        snapshots.select(*STAGED_COLUMNS, F.unix_micros("snapshot_at").alias("run_us"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy("run_us")
        .parquet(path)
    )


def read_staged(spark: SparkSession, path: str, run_at: dt.datetime | str | None = None) -> DataFrame:
    """Staged rows of every run, or of one run (partition-pruned)."""
    staged = spark.read.schema(STAGED).parquet(path)
    if run_at is not None:
        staged = staged.filter(F.col("run_us") == F.lit(to_micros(run_at)))
    return staged.select(*STAGED_COLUMNS)
